"""A keyed Feistel permutation of mixed-radix numbers, implemented as a column expression."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from vestline.llm.frames import bind_once

FEISTEL_ROUNDS = 10


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of a string column."""
    padded_key = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def permute(
    digits: Column, radices: Column, tweak: Column, key: bytes, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of digits, each less than its radix.

    The digits at even and odd indices form the two halves of a Feistel network. Each round adds a
    keyed hash of one half to the other, modulo the radices, so the result stays within the domain.
    Different tweaks give independent permutations.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
        serialized = (
            F.array_join(arr.cast("array<string>"), ",")
            for arr in (radices, other_half)
        )

        def shift_digit(message: Column, digit: Column, i: Column) -> Column:
            digest = hmac_sha256(key, F.concat_ws("|", message, i.cast("string")))
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = F.pmod(
                digit - shift if inverse else digit + shift, radices[i]
            ).cast("int")
            return F.when(i % 2 == round_index % 2, shifted).otherwise(digit)

        return bind_once(
            F.concat_ws("|", tweak, round_index.cast("string"), *serialized),
            lambda message: F.transform(
                state, lambda digit, i: shift_digit(message, digit, i)
            ),
        )

    rounds = F.sequence(F.lit(0), F.lit(FEISTEL_ROUNDS - 1))
    return F.aggregate(F.reverse(rounds) if inverse else rounds, digits, apply_round)
