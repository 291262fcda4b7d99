"""Detect and redact credentials using only DataFrame functions.

Each rule's regex is compiled to a Boolean trigram query and evaluated against an inverted index.
The regex then runs only on that rule's candidate documents. Rules without required trigrams fall
back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewatch.llm import trigram_index
from closewatch.llm.frames import (
    DOC_ID,
    PassthroughColumns,
    bind,
    broadcast_keys_if_small,
    pack_row,
    replace_spans,
    materialize_to_parquet,
    unpack_row,
)
from closewatch.llm.trigram_queries import MATCH_ALL, build_trigram_query, trigrams_in

_FINDINGS_TYPE = (
    "array<struct<start: int, rule: int, end: int, kind: string, secret_start: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    `pattern` must behave the same in Java and Python and must not match the empty string. Capture
    `group` holds the secret and must end where the match ends. A match whose secret is shorter than
    `min_length` is dropped but still consumes its text, so no other match of the rule starts in it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Documented formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{30,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", "[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", "Bearer +([A-Za-z0-9._~+/=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]{3,})(?=@)", group=1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def _match_starts(matches: Column, gaps: Column) -> Column:
    """Return the start offset of each match, given the unmatched `gaps` before them.

    Spark has no built-in for match offsets or cumulative sums over an array. Instead, build a mask
    with one byte per character, mark each match's first byte, and scan for markers in linear time.
    """
    mask_segments = F.zip_with(
        F.slice(gaps, 1, F.size(matches)),
        matches,
        lambda gap, match: F.concat(
            F.repeat(F.lit(" "), F.length(gap)),
            F.rpad(F.lit("x"), F.length(match), " "),
        ),
    )
    return bind(
        F.array_join(mask_segments, "").cast("binary"),
        lambda start_mask: F.filter(
            F.sequence(F.lit(0), F.length(start_mask) - 1),
            lambda offset: F.substring(start_mask, offset + 1, 1) == F.lit(b"x"),
        ),
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return the rule's leftmost, non-overlapping matches in `text`, or null if there are none."""
    pattern = F.lit(rule.pattern)

    def to_finding(hit: Column) -> Column:
        end = hit.start + F.length(hit.match)
        secret_start = end - F.length(hit.secret)
        return F.struct(hit.start, F.lit(rule_id), end, F.lit(rule.kind), secret_start)

    def build_findings(matches: Column) -> Column:
        starts = _match_starts(matches, F.split(text, pattern))
        zipped = F.arrays_zip(
            starts, matches, F.regexp_extract_all(text, pattern, rule.group)
        )
        hits = zipped.cast("array<struct<start: int, match: string, secret: string>>")
        valid_hits = F.filter(hits, lambda hit: F.length(hit.secret) >= rule.min_length)
        return F.when(
            F.size(matches) > 0,
            F.transform(valid_hits, to_finding).cast(_FINDINGS_TYPE),
        )

    return bind(F.regexp_extract_all(text, pattern, 0), build_findings)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    index: DataFrame | None = None,
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Add a `findings` array to `docs` (`doc_id`, `text`), sorted by start offset and then rule.

    A finding has the match's `start` and exclusive `end` in code points, the `rule` index and
    `kind`, and the `secret_start` within the match. Null or empty text has no findings. Null and
    duplicate IDs do not affect the results. `index` may be the persisted output of `build_index`
    for these documents; if omitted, only the postings that the rules need are built.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_ids = [rule_id for rule_id, query in queries.items() if query != MATCH_ALL]
    if index is None:
        index = trigram_index.build_index(
            docs, set().union(*map(trigrams_in, queries.values()))
        )
    candidates = trigram_index.find_candidates(
        index, [queries[rule_id] for rule_id in indexed_ids]
    )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        findings = _find_rule_matches(F.col("text"), rule, rule_id)
        if rule_id not in indexed_ids:
            return findings
        return F.when(
            F.col("bitmaps")[indexed_ids.index(rule_id)].bitwiseAND(F.col("bit")) != 0,
            findings,
        )

    passthrough = PassthroughColumns(keep, ["findings"])
    block, bit = trigram_index.block_and_bit(F.col("doc_id"), F.col("text"))
    by_rule = F.array(*(apply_rule(*entry) for entry in enumerate(rules))).cast(
        f"array<{_FINDINGS_TYPE}>"
    )
    return passthrough.finish(
        docs.select(
            "text", block.alias("block"), bit.alias("bit"), *passthrough.columns()
        )
        .join(
            broadcast_keys_if_small(
                materialize_to_parquet(candidates, "secret-candidates")
            ),
            "block",
            "left",
        )
        .withColumn("findings", F.sort_array(F.flatten(F.array_compact(by_rule))))
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Return all rows of `docs` with every secret replaced by `mask`. Other text is unchanged."""
    packed = pack_row(docs).withColumn("doc_id", F.col("row.doc_id"))
    scanned = find_secrets(packed, rules, keep=["text", "row"])
    spans = F.expr(
        "transform(findings, found -> struct(found.secret_start AS start, found.end))"
    )
    redacted_text = replace_spans(F.col("text"), F.col("spans"), mask)
    return unpack_row(scanned.withColumn("spans", spans), redacted_text)
