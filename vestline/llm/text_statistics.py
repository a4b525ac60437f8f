"""Per-row text statistics for quality filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.llm.frames import WORD_PATTERN, bind_once, make_struct, split_words

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

_WINDOW_WORDS = 5


def with_statistics(df: DataFrame) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS`` for the ``text`` column. All are 0 when the text is null.

    Only lines containing a word are counted. ``n_dup_lines`` counts duplicates of an earlier line,
    and ``n_repeat_words`` counts words covered by five-word windows that repeat within the text.
    """
    text = F.coalesce(df["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = make_struct(words=split_words(text), lines=lines)

    def build_statistics_struct(tokens: Column, word_text: Column) -> Column:
        def count_chars_excluding(char_class: str) -> Column:
            return F.length(F.regexp_replace(word_text, f"{char_class}+", ""))

        counts = {
            "n_words": F.size(tokens["words"]),
            "word_chars": F.length(word_text),
            "n_symbols": F.regexp_count(word_text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(tokens["lines"])
            - F.size(F.array_distinct(tokens["lines"])),
            "n_repeat_words": bind_once(
                _hash_windows(tokens["words"]), _count_words_in_repeated_windows
            ),
            "n_lines": F.size(tokens["lines"]),
            "n_capitals": count_chars_excluding(r"\P{Lu}"),
            "n_non_letters": count_chars_excluding(r"\p{L}"),
        }
        return make_struct(
            **{name: counts[name].cast("long") for name in STATISTIC_COLUMNS}
        )

    def compute_statistics(tokens: Column) -> Column:
        return bind_once(
            F.concat_ws("", tokens["words"]),
            lambda word_text: build_statistics_struct(tokens, word_text),
        )

    return df.select("*", F.inline(F.transform(F.array(tokenized), compute_statistics)))


def _hash_windows(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    return F.transform(
        start_words,
        lambda word, i: F.xxhash64(
            word, *(words[i + k] for k in range(1, _WINDOW_WORDS))
        ),
    )


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            adjacent_hashes = (
                F.get(sorted_windows, i + offset)["hash"] for offset in (-1, 1)
            )
            return window["hash"].isin(*adjacent_hashes)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_WINDOW_WORDS))
        )

    sorted_windows = F.sort_array(
        F.transform(hashes, lambda value, i: make_struct(hash=value, start=i))
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, 0).otherwise(
        bind_once(bind_once(sorted_windows, find_duplicate_starts), count_covered_words)
    )
