"""Filter out texts that are short, repetitive, or outliers for their language and source.

Only built-in DataFrame functions are used. Statistics are computed per row, so words are never
shuffled. Outliers are detected using a minimum covariance determinant estimate, which is robust to
the low-quality texts in a source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewatch.llm.frames import (
    DOC_ID,
    PassthroughColumns,
    pack_row,
    materialize_to_parquet,
    unpack_row,
    text_or_empty,
)
from closewatch.llm.robust_covariance import RobustCovariance, chi_square_quantile
from closewatch.operators.joins import broadcast_or_salted_join
from closewatch.session import materialize

_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESULT_COLUMNS = (*_STATISTIC_COLUMNS, "base_failed", "kept", "distance")

# Statistics transformed to be approximately normal, each mapped to a lower bound on its scale.
# Text length is deliberately excluded: an unusually long text is not lower quality.
_FEATURE_SCALE_FLOORS = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the two fixed rules and for outlier detection.

    `support` is the fraction of a cohort assumed to be inliers, and `false_alarms` is the false
    positive rate for a normally distributed cohort. A source with fewer than `min_cohort` texts in
    a language is compared with that whole language; a language with fewer has no outliers.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    false_alarms: float = 1e-4
    min_cohort: int = 30


def text_statistics(texts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute statistics for each non-null `text`, splitting words on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words covered by any trigram that occurs more than once in the text.
    """
    normalized_text = F.col("text")
    for whitespace in "\t\n\v\f\r":
        normalized_text = F.replace(normalized_text, F.lit(whitespace), F.lit(" "))
    tokenized = texts.select(
        *keep,
        "text",
        F.split(normalized_text, " ").alias("parts"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias(
            "lines"
        ),
    ).selectExpr(
        *keep,
        "array_remove(parts, '') AS words",
        "bigint(length(text) - size(parts) + 1) AS word_chars",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        "bigint(regexp_count(text, '[A-Z]')) AS n_capitals",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
    )
    # Sorting makes equal trigrams adjacent. The last two are null-padded, so they match no others.
    trigrams_expr = """sort_array(CAST(
        arrays_zip(
            words, slice(words, 2, size(words)), slice(words, 3, size(words)),
            sequence(0, size(words)))
        AS array<struct<first: string, second: string, third: string, at: int>>))"""
    repeats_expr = """filter(sequence(0, size(windows) - 1), i -> i > 0
        AND windows[i].third <=> windows[i - 1].third
        AND windows[i].second <=> windows[i - 1].second
        AND windows[i].first = windows[i - 1].first)"""
    positions_expr = f"""transform({repeats_expr}, i -> concat(
        sequence(windows[i].at, windows[i].at + 2),
        sequence(windows[i - 1].at, windows[i - 1].at + 2)))"""
    return tokenized.selectExpr(
        "* EXCEPT (words)",
        "bigint(size(words)) AS n_words",
        f"{trigrams_expr} AS windows",
    ).selectExpr(
        "* EXCEPT (windows)",
        f"bigint(size(array_distinct(flatten({positions_expr})))) AS n_repeat_words",
    )


def _with_cohorts(stats: DataFrame, min_cohort: int) -> DataFrame:
    source_counts = stats.filter("NOT base_failed").groupBy("origin").count()
    large_sources = materialize(source_counts.filter(F.col("count") >= min_cohort))
    cohort = F.expr("if(count IS NULL, language, origin)")
    return broadcast_or_salted_join(
        stats, large_sources, ["origin"], "left"
    ).withColumn("cohort", cohort)


def evaluate_quality(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    *,
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Add text statistics and a `kept` flag for each row of `docs` (`text`, `lang`, `source`).

    A text that fails a fixed rule (`base_failed`), such as a null or empty one, is rejected, has no
    `distance` and is excluded from the estimates. Any other text is kept unless its robust
    `distance` from its cohort is too large. A null language or source is treated as its own value.
    """
    passthrough = PassthroughColumns(keep, _RESULT_COLUMNS)
    texts = docs.select(
        text_or_empty().alias("text"),
        F.expr("xxhash64(lang IS NULL, lang) AS language"),
        F.expr("xxhash64(lang IS NULL, lang, source IS NULL, source) AS origin"),
        *passthrough.columns(),
    )
    fails_rules = (
        f"n_words < {max(settings.min_words, 1)}"
        f" OR 100 * n_repeat_words > {settings.max_repeat_percent} * n_words"
    )
    stats = (
        materialize_to_parquet(
            text_statistics(texts, ["language", "origin", *passthrough.aliases]),
            "text-statistics",
        )
        .withColumn("base_failed", F.expr(fails_rules))
        .withColumn(
            "vector",
            F.expr(f"if(base_failed, NULL, array({', '.join(_FEATURE_SCALE_FLOORS)}))"),
        )
    )
    points = _with_cohorts(stats, settings.min_cohort)
    cohort_vectors = points.filter("NOT base_failed").selectExpr(
        "explode(array_distinct(array(cohort, language))) AS cohort", "vector"
    )
    model = RobustCovariance(
        materialize_to_parquet(cohort_vectors, "quality-points"),
        list(_FEATURE_SCALE_FLOORS.values()),
        settings.support,
    )
    cutoff = chi_square_quantile(1 - settings.false_alarms, len(_FEATURE_SCALE_FLOORS))
    is_outlier = (F.col("population") >= settings.min_cohort) & (
        F.col("squared_distance") > cutoff
    )
    result_columns = {
        "kept": ~F.col("base_failed") & ~is_outlier,
        "distance": F.sqrt("squared_distance"),
    }
    return passthrough.finish(model.with_distances(points).withColumns(result_columns))


def remove_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    packed = pack_row(docs).select("*", "row.lang", "row.source")
    evaluated = evaluate_quality(packed, settings, keep=["text", "row"])
    return unpack_row(evaluated.filter("kept"), F.col("text"))
