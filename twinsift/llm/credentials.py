"""Secret scanning with multi-part credential linking, using only native DataFrame operations.

Strong patterns are always reported. A username, short password, random-looking string or host is weak evidence on
its own. These weak candidates are reported only if a complementary candidate appears before or after them in the
same scope: a paragraph or a ``[section]`` of a configuration file.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinsift.frames import force_shuffle_join
from twinsift.llm.columns import unique_column_name
from twinsift.runtime import store

BLOCK_CHARS = 1024
FINDINGS_SCHEMA = (
    "array<struct<start:long,end:long,kind:string,linked_to:long,match_start:long>>"
)


@dataclass(frozen=True)
class DetectionRule:
    """A rule for one credential component. ``lead`` (the prefix) and ``value`` (the reported span) are Java regexes.

    Matches do not overlap, and values that are shorter than ``min_length`` or fail ``check`` are dropped. A rule
    that ``needs`` other roles is weak. ``clue`` is a cheap prefilter regex that must match for the rule to match.
    """

    kind: str
    role: str
    lead: str
    value: str
    min_length: int = 1
    needs: tuple[str, ...] = ()
    check: str = ""
    clue: str = "[:=]"

    @property
    def pattern(self) -> str:
        """The full regex, with the value as its only capture group."""
        return f"{self.lead}({self.value})"


def _assignment_pattern(key_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?"""


def _bounded_assignment_pattern(key_pattern: str) -> str:
    return rf"(?<![A-Za-z]){_assignment_pattern(key_pattern)}"


BASE64_RUN_PATTERN = "[A-Za-z0-9+/]{20}"
HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*(?<![.-])(?::\d+)?"
USER_KEY_PATTERN = "user(?:_?name|_?id)?|login|uid|client_?id|access_?key(?:_?id)?|account(?:_?name|_?s?id)?"
SECRET_KEY_PATTERN = "password|passwd|passphrase|pass|pwd|secret(?:_?access)?(?:_?key)?|token|(?:api|account|private)_?key"
MIXED_ALPHANUMERIC_PATTERN = "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"

STRONG_RULES = (
    DetectionRule(
        "assign",
        "secret",
        _assignment_pattern("password|passwd|secret|token|api_?key"),
        "[A-Za-z0-9+/_.=-]+",
        6,
    ),
    DetectionRule(
        "access", "identifier", "", "AKIA[A-Z0-9]{16,}", clue=BASE64_RUN_PATTERN
    ),
    DetectionRule("hex", "secret", "", "[0-9a-f]{24,}", clue=BASE64_RUN_PATTERN),
)
WEAK_RULES = (
    DetectionRule(
        "user",
        "identifier",
        _bounded_assignment_pattern(USER_KEY_PATTERN),
        "[A-Za-z0-9@_.+-]+",
        2,
        ("secret",),
    ),
    DetectionRule(
        "url_user", "identifier", "://", r"[^\s:/@]+(?=:[^\s/@]+@)", 1, ("secret",)
    ),
    DetectionRule(
        "password",
        "secret",
        _bounded_assignment_pattern(SECRET_KEY_PATTERN),
        r"""[^\s"';,]+""",
        3,
        ("identifier", "endpoint"),
    ),
    DetectionRule(
        "url_password",
        "secret",
        r"://[^\s:/@]*:",
        r"[^\s/@]+(?=@)",
        1,
        ("identifier", "endpoint"),
    ),
    DetectionRule(
        "opaque",
        "secret",
        "",
        "[A-Za-z0-9+/]{20,}={0,2}",
        20,
        ("identifier",),
        MIXED_ALPHANUMERIC_PATTERN,
        BASE64_RUN_PATTERN,
    ),
    DetectionRule(
        "host",
        "endpoint",
        _bounded_assignment_pattern("host(?:name)?|server|endpoint"),
        rf"(?!\w+://){HOST_PATTERN}",
        3,
        ("secret",),
    ),
    DetectionRule(
        "url_host", "endpoint", r"://(?:[^\s/@]+@)?", HOST_PATTERN, 1, ("secret",)
    ),
)
RULES = STRONG_RULES + WEAK_RULES
SCOPE_END_RULE = DetectionRule(
    "scope_end", "boundary", "", r"\n(?=[\x20\t\r]*(?:\n|\[[^\]\n]{1,80}\]\r?\n))"
)


def _may_contain_secret(text: Column) -> Column:
    """Prefilter for texts that match a strong rule or a secret-role rule, since every finding requires one."""
    matches_by_prefilter: dict[str, list[Column]] = {}
    for rule in RULES:
        if not rule.needs or rule.role == "secret":
            matches_by_prefilter.setdefault(rule.clue, []).append(
                text.rlike(rule.pattern)
            )
    conditions = (
        text.rlike(prefilter) & reduce(operator.or_, matches)
        for prefilter, matches in matches_by_prefilter.items()
    )
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Extract candidates per ``row``: ``kind``, ``role``, ``needs``, ``match_start``, ``start``, ``end``, ``scope``.

    Spark's regex extraction does not return offsets, so they are computed as running sums of match and gap lengths.
    """

    def extract_matches(rule: DetectionRule) -> Column:
        pattern = F.lit(rule.pattern)
        segments = F.arrays_zip(
            F.split("text", rule.pattern).alias("gap"),
            F.regexp_extract_all("text", pattern, 0).alias("whole"),
            F.regexp_extract_all("text", pattern, 1).alias("value"),
        )
        return F.transform(
            F.filter(segments, lambda segment: segment.whole.isNotNull()),
            lambda segment: F.struct(
                F.lit(rule.kind).alias("kind"),
                F.lit(rule.role).alias("role"),
                F.lit(list(rule.needs)).cast("array<string>").alias("needs"),
                (F.length(segment.gap) + F.length(segment.whole)).alias("advance"),
                F.length(segment.whole).alias("match_length"),
                F.length(segment.value).alias("length"),
                (
                    (F.length(segment.value) >= rule.min_length)
                    & segment.value.rlike(rule.check)
                ).alias("sound"),
            ),
        )

    matches = texts.select(
        "row", F.posexplode(F.concat(*map(extract_matches, (*RULES, SCOPE_END_RULE))))
    )
    matches = matches.select("row", "pos", "col.*")
    matches = matches.withColumn(
        "end", F.sum("advance").over(Window.partitionBy("row", "kind").orderBy("pos"))
    )
    matches = matches.filter("sound").withColumn(
        "start", F.col("end") - F.col("length")
    )
    is_scope_end = F.col("kind") == SCOPE_END_RULE.kind
    scoped = matches.withColumn(
        "scope",
        F.count_if(is_scope_end).over(Window.partitionBy("row").orderBy("start")),
    )
    match_start = (F.col("end") - F.col("match_length")).alias("match_start")
    return scoped.filter(~is_scope_end).select(
        "row", "scope", "kind", "role", "needs", match_start, "start", "end"
    )


def _link_weak_candidates(candidates: DataFrame, reach: int | None) -> DataFrame:
    """Link each weak candidate to the start of the nearest complementary one in its scope, dropping unmatched ones.

    The interval join runs as one sorted sweep per direction, carrying forward the last candidate seen. This avoids
    generating pairs, however many candidates a scope has. Overlapping candidates are not linked.
    """

    def build_sweep_expr(forward_col: str, backward_col: str) -> str:
        return f"posexplode(array({forward_col}, -{backward_col})) AS (direction, position)"

    probes = (
        candidates.withColumn("role", F.explode("needs"))
        .drop("needs")
        .selectExpr("*", build_sweep_expr("start", "end"))
    )
    targets = candidates.selectExpr(
        "row", "scope", "role", "start AS other_start", build_sweep_expr("end", "start")
    )
    window = Window.partitionBy("row", "scope", "role", "direction").orderBy("position")
    last_target = F.max(
        F.when(F.isnotnull("other_start"), F.struct("position", "other_start"))
    ).over(window)
    linked = probes.unionByName(targets, allowMissingColumns=True).withColumn(
        "passed", last_target
    )
    linked = linked.filter("kind IS NOT NULL AND passed IS NOT NULL").withColumn(
        "gap", F.expr("position - passed.position")
    )
    if reach is not None:
        linked = linked.filter(F.col("gap") <= reach)
    nearest_start = F.min(F.struct("gap", "passed.other_start"))["other_start"]
    return linked.groupBy("row", "start", "end", "kind", "match_start").agg(
        nearest_start.alias("linked_to")
    )


def _detect_secrets(texts: DataFrame, reach: int | None) -> DataFrame:
    """Collect ``findings`` for each ``row`` that has any, dropping weak findings with the same span as a strong one."""
    candidates = store(_extract_candidates(texts), "credential-parts")
    strong = candidates.filter(F.size("needs") == 0).select(
        "row", "start", "end", "kind", "match_start"
    )
    weak = _link_weak_candidates(candidates, reach).join(
        strong, ["row", "start", "end"], "left_anti"
    )
    rule_order = F.array_position(
        F.lit([rule.kind for rule in RULES]), F.col("kind")
    ).alias("order")
    sorted_findings = F.sort_array(
        F.collect_list(
            F.struct("start", rule_order, "end", "kind", "linked_to", "match_start")
        )
    )
    grouped = strong.unionByName(weak, allowMissingColumns=True).groupBy("row")
    return grouped.agg(
        F.transform(sorted_findings, lambda finding: finding.dropFields("order")).alias(
            "findings"
        )
    )


def with_secrets(
    docs: DataFrame, reach: int | None = None, output_col: str = "secrets"
) -> DataFrame:
    """Scan the full ``text`` and add an array of findings, sorted by start offset and then by ``RULES`` order.

    Each finding has ``start`` and exclusive ``end`` offsets in code points, and a ``kind``. Weak findings also have
    ``linked_to``, the start of the nearest complementary candidate in the same scope. ``reach`` caps the number of
    characters between the two and is unlimited by default. Findings of different kinds may overlap. Null or empty
    text has no findings. Rows are scanned independently, so ids may be null or duplicated. Only rows that match a
    pattern are shuffled.

    ``start`` is the offset of the value. ``match_start`` is the offset of the full match, including any prefix such
    as ``token=``.
    """
    if reach is not None and reach < 1:
        raise ValueError(f"reach must be at least 1, got {reach}")
    docs, row_id_col, needs_scan = (
        docs.drop(output_col),
        unique_column_name(docs, "row"),
        _may_contain_secret(F.col("text")),
    )
    empty_findings = F.array().cast(FINDINGS_SCHEMA)
    docs_to_scan = store(
        docs.filter(needs_scan).withColumn(row_id_col, F.monotonically_increasing_id()),
        "suspects",
    )
    findings = _detect_secrets(
        docs_to_scan.select(F.col(row_id_col).alias("row"), "text"), reach
    ).toDF(row_id_col, output_col)
    scanned = docs_to_scan.join(
        force_shuffle_join(findings), row_id_col, "left"
    ).withColumn(output_col, F.coalesce(output_col, empty_findings))
    return (
        docs.filter(~needs_scan)
        .withColumn(output_col, empty_findings)
        .union(scanned.drop(row_id_col))
    )


def _redact_spans(findings: Column, replacement: str) -> Column:
    """Replace each contiguous span of ``text`` covered by findings with ``replacement``.

    With starts and ends sorted independently, the uncovered spans lie between each end and the next start.
    They are sliced from fixed-size blocks because ``substring`` scans from the start of the string on every call.
    """

    def rebuild_text(blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                F.floor(position / BLOCK_CHARS).cast("int") for position in (start, end)
            )
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return F.substr(block_text, start % BLOCK_CHARS + 1, end - start)

        starts = F.sort_array(findings["start"])
        ends = F.sort_array(findings["end"])
        next_starts = F.slice(starts, 2, F.size(findings))
        gaps = F.zip_with(
            ends,
            next_starts,
            lambda end, start: F.when(end < start, slice_text(end, start)),
        )
        head = slice_text(F.lit(0), starts[0])
        tail = slice_text(F.element_at(ends, -1), F.length("text"))
        return F.concat_ws(replacement, head, gaps, tail)

    return F.transform(
        F.array(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)),
        rebuild_text,
    )[0]


def redact_secrets(
    docs: DataFrame, replacement: str = "[REDACTED]", reach: int | None = None
) -> DataFrame:
    """Replace the ``with_secrets`` findings in ``text`` with ``replacement``, preserving all rows and columns.

    Overlapping or adjacent findings share one replacement. Null texts and texts without findings are unchanged.
    """
    findings_col = unique_column_name(docs, "secrets")
    redacted_text = F.when(
        F.size(findings_col) > 0, _redact_spans(F.col(findings_col), replacement)
    ).otherwise(F.col("text"))
    return (
        with_secrets(docs, reach, findings_col)
        .withColumn("text", redacted_text)
        .drop(findings_col)
    )
