"""Detect credentials in text by pairing related regex matches, using only DataFrame operations.

Strong matches are reported on their own. Weak matches, such as a username, a host or a random-looking token, are
reported only when the rest of a credential appears in the same scope.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.llm.columns import DOC_ID, TEXT, text_or_empty

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BORDER = "border"


@dataclass(frozen=True)
class ScanRule:
    """A regex detection rule. Its matches are leftmost and non-overlapping; those that fail ``check`` are dropped."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_SECRET_NAME_PATTERN = "(?i)(?:password|passwd|secret|token|api_?key)"
_ACCOUNT_NAME_PATTERN = (
    "(?i)(?:user(?:_?name)?|login|account(?:_?name)?|(?:client|app|key)_?id)"
)
_SHORT_VALUE_PATTERN = f"{_VALUE_CHAR_PATTERN}{{1,5}}+(?!{_VALUE_CHAR_PATTERN})"
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

STRONG_RULES = (
    # Check the value length after matching, so a short value still consumes its text and blocks overlapping matches.
    ScanRule(
        "assign",
        SECRET,
        f"{_SECRET_NAME_PATTERN}{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        strong=True,
        check=f"^{_SECRET_NAME_PATTERN}{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}",
    ),
    ScanRule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    ScanRule("hex", SECRET, "[0-9a-f]{24,}", strong=True),
)
WEAK_RULES = (
    ScanRule(
        "opaque",
        SECRET,
        f"(?<!{_KEY_CHAR_PATTERN}){_KEY_CHAR_PATTERN}{{32,}}=*",
        check="^(?=.*[0-9])(?=.*[a-z]).*[A-Z]",
    ),
    ScanRule(
        "short_password",
        SECRET,
        rf"(?i)\b(?:(?:pwd|pass){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+|passw(?:or)?d{_ASSIGNMENT_PATTERN}{_SHORT_VALUE_PATTERN})",
    ),
    ScanRule(
        "account", IDENTIFIER, rf"{_ACCOUNT_NAME_PATTERN}{_ASSIGNMENT_PATTERN}[\w.@-]+"
    ),
    ScanRule("url", ENDPOINT, r"\b[a-z][a-z0-9+]{1,15}://[\w.:@-]+"),
    ScanRule(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w-]+\.[\w.-]+(?::[0-9]+)?",
    ),
)
# A blank line or a config section header ends a scope.
SCOPE_BOUNDARY_RULE = ScanRule(
    "border", BORDER, r"\n[ \t\r]*(?=\n|\[[\w. -]{1,80}\]\r?\n)"
)


def find_secrets(
    docs: DataFrame, rules: Sequence[ScanRule] = STRONG_RULES + WEAK_RULES
) -> DataFrame:
    """Return ``doc_id`` and the detected credential ``spans`` for each input row.

    Each span is a struct of ``kind``, ``start``, ``end``, ``strong`` and ``partner``. Offsets are zero-based code
    point positions with an exclusive end. Spans are sorted by start, then by the order of ``rules``.

    Strong matches are always reported. A weak match is reported if its scope contains a non-overlapping complementary
    match (a secret for an identifier or endpoint, and vice versa). ``partner`` is the start of the nearest such match,
    with ties going to the earliest, or null if there is none.

    Null and empty texts have no spans. Each row is scanned independently and in full, so duplicate rows and null ids
    are preserved. Empty input produces empty output. Other columns are ignored.
    """
    spans_df = materialize(
        _compute_spans(
            materialize(_extract_matches(docs, [*rules, SCOPE_BOUNDARY_RULE]))
        )
    )
    paired_df = spans_df.join(
        _find_nearest_partners(spans_df.where(F.isnotnull("kind"))),
        ["row", "rank", "start"],
        "left",
    )
    span = F.struct(
        "start",
        "rank",
        F.struct("kind", "start", "end", "strong", "partner").alias("span"),
    )
    reported_spans = F.collect_list(
        F.when(F.col("strong") | F.isnotnull("partner"), span)
    )
    return (
        paired_df.groupBy("row", DOC_ID)
        .agg(F.array_sort(reported_spans)["span"].alias("spans"))
        .drop("row")
    )


def _extract_matches(docs: DataFrame, rules: Sequence[ScanRule]) -> DataFrame:
    """Return one row per match, with its length and the gap since the previous match of the same rule.

    Each document also gets a placeholder row, so documents without matches are reported without rereading the source.
    """
    texts_df = docs.select(
        F.monotonically_increasing_id().alias("row"),
        DOC_ID,
        text_or_empty().alias(TEXT),
    )
    # Every finding requires a strong match or a secret, so this prefilter skips the other rules for most documents.
    is_candidate = reduce(
        or_,
        [
            F.col(TEXT).rlike(rule.pattern)
            for rule in rules
            if rule.strong or rule.role == SECRET
        ],
    )
    matches = F.when(
        is_candidate,
        F.concat(
            *(_extract_rule_matches(rule, rank) for rank, rule in enumerate(rules))
        ),
    )
    return texts_df.select(
        "row", DOC_ID, F.inline(F.array_append(matches.otherwise(F.array()), None))
    )


def _extract_rule_matches(rule: ScanRule, rank: int) -> Column:
    """Build an array of match structs for one rule.

    Spark does not return match offsets, so split on the same pattern to measure the gaps between matches.
    """
    matches = F.regexp_extract_all(TEXT, F.lit(rule.pattern), 0).alias("match")
    pairs = F.arrays_zip(F.split(TEXT, rule.pattern).alias("gap"), matches)
    return F.transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()),
        lambda pair, index: F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).alias("role"),
            F.lit(rule.strong).alias("strong"),
            index.alias("number"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            pair["match"].rlike(rule.check).alias("passes"),
        ),
    )


def _compute_spans(matches_df: DataFrame) -> DataFrame:
    """Convert gaps and lengths to offsets, and assign each match a ``scope`` by counting preceding boundaries."""
    rule_window = (
        Window.partitionBy("row", "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_window = Window.partitionBy("row").orderBy("start")
    return (
        matches_df.repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(rule_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(F.col("role") == BORDER).over(doc_window))
        .where(F.isnull("kind") | (F.col("passes") & (F.col("role") != BORDER)))
        .drop("number", "gap", "length", "passes")
    )


def _find_nearest_partners(spans_df: DataFrame) -> DataFrame:
    """Find each span's nearest complementary span in the same scope.

    Uses a sweep line in each direction, searching backward from span starts and forward from span ends.
    """
    events_df = spans_df.select("*", F.explode(F.lit([True, False])).alias("opens"))
    is_start = F.col("opens")
    is_secret = F.col("role") == SECRET
    start = F.col("start")
    end = F.col("end")
    position = F.when(is_start, start).otherwise(end)
    scope_window = Window.partitionBy("row", "scope").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def find_best_complement(candidate: Column, window: WindowSpec) -> Column:
        best_secret, best_non_secret = (
            F.min(F.when(role_filter, candidate)).over(window)
            for role_filter in (is_secret, ~is_secret)
        )
        return F.when(is_secret, best_non_secret).otherwise(best_secret)

    # Ends sort before starts at the same position, so adjacent spans can be paired.
    preceding_span = F.when(~is_start, F.struct((-end).alias("minus_end"), start))
    events_df = events_df.withColumn(
        "behind",
        find_best_complement(preceding_span, scope_window.orderBy(position, is_start)),
    )
    events_df = events_df.withColumn(
        "ahead",
        find_best_complement(
            F.when(is_start, start),
            scope_window.orderBy(position.desc(), is_start.desc()),
        ),
    )
    partner = F.when(is_start, F.col("behind.start")).otherwise(F.col("ahead"))
    distance = F.when(is_start, start + F.col("behind.minus_end")).otherwise(
        F.col("ahead") - end
    )
    nearest_partner = F.min(F.struct(distance, partner.alias("partner")))["partner"]
    return (
        events_df.where(F.isnotnull(partner))
        .groupBy("row", "rank", "start")
        .agg(nearest_partner.alias("partner"))
    )
