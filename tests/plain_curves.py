"""Unoptimized reference implementation of the textbook Smith-Wilson method for a single curve."""

from functools import cache

import numpy as np

UFR = 0.0345
MONTHS = np.arange(1801)


def _wilson_kernel(t, u, alpha, omega):
    low, high = np.minimum(t, u), np.maximum(t, u)
    return np.exp(-omega * (t + u)) * (
        alpha * low - np.exp(-alpha * high) * np.sinh(alpha * low)
    )


def _solve_weights(tenors, rates, alphas, omega):
    """Return the coupon years and their kernel weights for each value in ``alphas``."""
    years = np.arange(1.0, max(tenors) + 1)
    cash_flows = np.zeros((len(tenors), len(years)))
    for row, (tenor, rate) in enumerate(zip(tenors, rates)):
        cash_flows[row, :tenor] = rate
        cash_flows[row, tenor - 1] += 1
    kernel = _wilson_kernel(
        years[:, None], years, np.reshape(alphas, (-1, 1, 1)), omega
    )
    price_residuals = 1 - cash_flows @ np.exp(-omega * years)
    return (
        years,
        np.linalg.solve(cash_flows @ kernel @ cash_flows.T, price_residuals)
        @ cash_flows,
    )


def compute_discount_factors(tenors, rates, alpha, maturities, ufr=UFR) -> np.ndarray:
    """Return discount factors at ``maturities`` (years). Par ``rates`` must already be adjusted."""
    omega = np.log(1 + ufr)
    maturities = np.asarray(maturities, dtype=float)
    years, (weights,) = _solve_weights(tenors, rates, alpha, omega)
    return (
        np.exp(-omega * maturities)
        + _wilson_kernel(maturities[:, None], years, alpha, omega) @ weights
    )


def compute_spot_rates(tenors, rates, alpha, maturities, ufr=UFR) -> np.ndarray:
    """Return annually compounded spot rates at positive ``maturities`` (years).

    The rate is NaN where the discount factor is not positive.
    """
    discount_factors = compute_discount_factors(tenors, rates, alpha, maturities, ufr)
    return (
        np.where(discount_factors > 0, discount_factors, np.nan)
        ** (-1 / np.asarray(maturities))
        - 1
    )


def compute_forward_gaps(tenors, rates, alpha_millionths, year) -> np.ndarray:
    """Return the forward rate at ``year`` minus the ultimate forward rate for each alpha."""
    omega = np.log(1 + UFR)
    alphas = np.asarray(alpha_millionths)[:, None] / 1e6
    years, weights = _solve_weights(tenors, rates, alphas, omega)
    kernel = _wilson_kernel(year, years, alphas, omega)
    kernel_derivative_term = (
        alphas
        * np.exp(-omega * (year + years) - alphas * year)
        * np.sinh(alphas * years)
    )
    price = np.exp(-omega * year) + (kernel * weights).sum(axis=1)
    price_derivative = -omega * price + (kernel_derivative_term * weights).sum(axis=1)
    return -price_derivative / price - omega


@cache
def smallest_alpha(
    tenors: tuple, rates: tuple, year: int = 20, stride: int = 1000
) -> float | None:
    """Grid-search for the smallest alpha with a forward gap within tolerance, or return None.

    Scan a coarse grid spaced ``stride`` millionths apart, then try every millionth in
    each interval whose ending gap is within tolerance or has changed sign.
    """
    coarse_grid = np.arange(50_000, 1_000_001, stride)
    gaps = compute_forward_gaps(tenors, rates, coarse_grid, year)
    for i in np.flatnonzero((abs(gaps) <= 1e-4) | (gaps * np.r_[0, gaps[:-1]] < 0)):
        fine_grid = np.arange(coarse_grid[max(i - 1, 0)], coarse_grid[i] + 1)
        converged = fine_grid[
            abs(compute_forward_gaps(tenors, rates, fine_grid, year)) <= 1e-4
        ]
        if len(converged):
            return converged[0] / 1e6
    return None
