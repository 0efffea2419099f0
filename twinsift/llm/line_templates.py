"""Template-based line deduplication using the fixed-depth tree from log parsing (He et al., 2017).

Each line is routed to a *leaf* by its token count and leading tokens. Within a leaf, a token's *support* is the
number of lines that contain it at the same position. Tokens with much lower support than the rest of their line
are variable fields, and masking them yields the line's *template*. Unlike the usual online clustering, counting
produces the same templates regardless of input order and partitioning.

Lines are shuffled as 32-bit token hashes. Most leaves are counted within a single task. Skewed leaves that would
overload a task use a distributed aggregation instead, with the same result.

Multi-line passages are detected with sliding *windows*: the shortest run of lines that starts or ends at a given
line and is long enough to be a passage. The windows within a shared passage cover it fully, regardless of alignment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinsift.frames import (
    broadcast_if_small,
    force_shuffle_join,
    join_group_aggregates,
)
from twinsift.functions import ragged
from twinsift.llm.columns import document_key, unique_column_name
from twinsift.llm.hashing import xxh64
from twinsift.llm.texts import Texts, segment_sums, iter_slices, words_per_line
from twinsift.runtime import (
    materialize_and_count,
    materialize,
    measured,
    get_shuffle_partitions,
    store,
)

WILDCARD = 0

# Leaf load is the token count plus a per-line overhead. The skew threshold is the mean task load, clamped to these bounds.
LINE_LOAD = 8
LEAF_LOAD_BOUNDS = (20_000, 2_000_000)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying lines as boilerplate.

    A template is recurring if it appears in at least ``min_docs`` documents. A line with more than ``passage_tokens``
    tokens is a passage and only needs ``min_passage_docs``, since it is unlikely to match by chance. Consecutive
    lines of that total length also form a passage, and match if they differ only in numbers and whitespace.

    The first ``depth`` tokens determine the leaf, so only numbers can vary among them. Lines with the same template
    match in at least ``similarity_percent`` of their positions. With ``keep_first``, the document with the lowest ID
    retains the lines, so that heavily duplicated text is not removed entirely.
    """

    min_docs: int = 5
    depth: int = 2
    similarity_percent: int = 70
    keep_first: bool = True
    passage_tokens: int = 50
    min_passage_docs: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.min_docs, self.min_passage_docs) < 2
            or self.depth < 1
            or not 0 < self.similarity_percent <= 100
        ):
            raise ValueError(
                f"need 2 or more documents, depth >= 1 and 0 < similarity_percent <= 100, got {self}"
            )

    def docs_needed(self, token_counts: np.ndarray) -> np.ndarray:
        """Return the minimum document frequency for each line's template, given the line's token count."""
        return np.where(
            token_counts > self.passage_tokens, self.min_passage_docs, self.min_docs
        )


def _positional_hashes(tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each (token, position) pair. The sum of these hashes identifies a sequence."""
    return ragged.mix64((positions + 1) << 32 | tokens.view(np.uint32))


def _tokenize_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, the token count per line and the line count per text.

    Tokens containing a digit are masked up front, unless they are the majority of a line, which is then treated as data.
    """
    words, lines = texts.words(), texts.lines()
    token_counts = words_per_line(words, lines)
    tokens = xxh64(texts.data, words.starts, words.lengths).astype(np.int32)
    has_digit = (
        words.holding(
            np.flatnonzero((texts.data >= ord("0")) & (texts.data <= ord("9")))
        )
        > 0
    )
    tokens[
        has_digit
        & np.repeat(
            2 * segment_sums(has_digit, token_counts) <= token_counts, token_counts
        )
    ] = WILDCARD
    return tokens, token_counts, lines.per_text


def _route(depth: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per non-blank line, with its token hashes and leaf key."""
    for batch in batches:
        row_offset = 0
        for values in iter_slices(batch["text"]):
            tokens, token_counts, n_lines = _tokenize_lines(Texts.of(values))
            row_indices = ragged.parent_indices(n_lines)[token_counts > 0]
            line_nos = ragged.concat_ranges(0, n_lines)[token_counts > 0]
            token_counts = token_counts[token_counts > 0]
            n_leading = np.minimum(token_counts, depth)
            leading_hashes = _positional_hashes(
                tokens[ragged.concat_ranges(ragged.starts(token_counts), n_leading)],
                ragged.concat_ranges(0, n_leading),
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices + row_offset),
                    "line_no": line_nos.astype(np.int32),
                    "leaf": segment_sums(leading_hashes, n_leading)
                    + ragged.mix64(token_counts),
                    "tokens": ragged.pack(tokens, token_counts),
                }
            )
            row_offset += len(values)


def _compute_template_hashes(
    tokens: np.ndarray,
    token_counts: np.ndarray,
    support: np.ndarray,
    rules: TemplateRules,
) -> pa.Array:
    """Return each line's template hash, or null if too few of its tokens are shared for the template to recur.

    A line's support is the highest support reached by at least ``similarity_percent`` of its tokens. Tokens with less
    than half of that support are masked as variable fields.
    """
    sorted_support = np.sort(ragged.parent_indices(token_counts) << 42 | support) & (
        (1 << 42) - 1
    )
    line_support = sorted_support[
        np.cumsum(token_counts) - (token_counts * rules.similarity_percent + 99) // 100
    ]
    min_docs = rules.docs_needed(token_counts)
    is_constant = (support >= np.repeat(min_docs, token_counts)) & (
        2 * support >= np.repeat(line_support, token_counts)
    )
    masked_tokens = np.where(is_constant, tokens, WILDCARD)
    return pa.array(
        segment_sums(
            _positional_hashes(masked_tokens, ragged.concat_ranges(0, token_counts)),
            token_counts,
        ),
        mask=line_support < min_docs,
    )


def _frequencies(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``group`` so that only skewed leaves can span multiple batches."""
    buffered = []
    for batch in batches:
        groups = batch["group"].to_numpy()
        if split_index := (
            len(batch)
            if batch["crowded"][-1].as_py()
            else np.searchsorted(groups, groups[-1])
        ):
            yield pa.Table.from_batches([*buffered, batch.slice(0, split_index)])
            buffered = []
        buffered.append(batch.slice(split_index))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _parse_leaves(
    rules: TemplateRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit lines that may recur, replacing their tokens with a template hash. Skewed leaves pass through unparsed."""
    for lines in _rebatch_by_group(batches):
        is_skewed = lines["crowded"].to_numpy()
        min_docs = rules.docs_needed(pc.list_value_length(lines["tokens"]).to_numpy())
        lines = lines.drop_columns(["crowded", "group"]).append_column(
            "needed", pa.array(min_docs)
        )
        yield from lines.filter(is_skewed).append_column(
            "template", pa.nulls(is_skewed.sum(), pa.int64())
        ).to_batches()
        lines = lines.filter(
            ~is_skewed & (_frequencies(lines["leaf"].to_numpy()) >= min_docs)
        )
        tokens, token_counts = ragged.unpack(lines["tokens"])
        support = _frequencies(
            _positional_hashes(tokens, ragged.concat_ranges(0, token_counts))
            ^ np.repeat(lines["leaf"].to_numpy(), token_counts)
        )
        templates = _compute_template_hashes(tokens, token_counts, support, rules)
        null_tokens = pa.nulls(len(lines), lines["tokens"].type)
        lines = lines.set_column(
            lines.column_names.index("tokens"), "tokens", null_tokens
        )
        yield from lines.append_column("template", templates).filter(
            templates.is_valid()
        ).to_batches()


def _parse_skewed_leaves(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Compute templates by aggregation, for leaves of any size. Identical lines share a ``form`` and are parsed once."""

    @F.arrow_udf("long")
    def hash_template(tokens: pa.Array, token_support: pa.Array) -> pa.Array:
        tokens, token_counts = ragged.unpack(tokens)
        positions, counts = (
            field.to_numpy() for field in token_support.flatten().flatten()
        )
        support = np.zeros(len(tokens), np.int64)
        support[
            np.repeat(ragged.starts(token_counts), token_support.value_lengths())
            + positions
        ] = counts
        return _compute_template_hashes(tokens, token_counts, support, rules)

    lines = lines.withColumn("form", F.xxhash64("tokens"))
    form_keys = ["leaf", "form"]
    distinct_lines = store(
        lines.groupBy(*form_keys, "tokens", "needed").count(), "forms"
    )
    exploded_tokens = distinct_lines.select(
        *form_keys, "count", "needed", F.posexplode("tokens").alias("position", "token")
    )
    token_keys = ["leaf", "position", "token"]
    support = (
        exploded_tokens.groupBy(*token_keys, "needed")
        .agg(F.sum("count").alias("support"))
        .filter("support >= needed")
    )
    form_support = join_group_aggregates(
        exploded_tokens, support.drop("needed"), token_keys
    ).groupBy(*form_keys)
    form_support = form_support.agg(
        F.collect_list(F.struct("position", "support")).alias("shared")
    )
    templates = distinct_lines.join(force_shuffle_join(form_support), form_keys).select(
        *form_keys, hash_template("tokens", "shared").alias("template")
    )
    return join_group_aggregates(
        lines.select("key", "line_no", "needed", *form_keys), templates, form_keys
    ).drop(*form_keys)


def extract_line_templates(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    load_bounds: tuple[int, int] = LEAF_LOAD_BOUNDS,
) -> DataFrame:
    """Return the candidate lines whose template may recur.

    Output columns are the document ``key``, the zero-based ``line_no``, the ``template`` hash, and ``needed``, the
    minimum document frequency for the template to count as recurring.
    """
    keyed_docs = docs.select(document_key().alias("key"), "text")
    fields = [
        keyed_docs.schema["key"],
        *StructType.fromDDL("line_no int, leaf long, tokens array<int>"),
    ]
    lines = keyed_docs.mapInArrow(partial(_route, rules.depth), StructType(fields))

    min_load, max_load = load_bounds
    leaf_loads = lines.groupBy("leaf").agg(
        F.sum(F.size("tokens") + LINE_LOAD).alias("load")
    )
    leaf_loads, metrics = measured(
        leaf_loads,
        lambda df: store(df.filter(F.col("load") > min_load)),
        total=F.sum("load"),
    )
    skew_threshold = min(
        max_load, metrics["total"] // get_shuffle_partitions(docs.sparkSession)
    )
    skewed_leaves, n_skewed = materialize_and_count(
        leaf_loads.filter(F.col("load") > skew_threshold)
    )

    lines = lines.join(
        broadcast_if_small(skewed_leaves, n_skewed), "leaf", "left"
    ).selectExpr(
        *lines.columns,
        "load IS NOT NULL AS crowded",
        "if(load IS NULL, leaf, xxhash64(key, line_no)) AS group",
    )
    lines = lines.repartition("group").sortWithinPartitions("group")
    parsed_fields = [*fields, *StructType.fromDDL("needed long, template long")]
    parsed = store(
        lines.mapInArrow(partial(_parse_leaves, rules), StructType(parsed_fields))
    )
    candidates = parsed.select("key", "line_no", "template", "needed")
    if n_skewed:
        candidates = candidates.unionByName(
            store(_parse_skewed_leaves(parsed.filter("template IS NULL"), rules))
        )
    return candidates.filter("template IS NOT NULL")


def _window_bounds(
    row_indices: np.ndarray, token_counts: np.ndarray, passage_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first line index and line count of each multi-line window that lies within a single document."""
    starts = ragged.starts(token_counts)
    ends = np.cumsum(token_counts)
    line_indices = np.arange(len(token_counts))
    first_lines = np.append(
        line_indices, np.searchsorted(starts, ends - passage_tokens) - 1
    )
    last_lines = np.append(
        np.searchsorted(ends, starts + passage_tokens, "right"), line_indices
    )
    is_valid = (
        (first_lines >= 0)
        & (first_lines < last_lines)
        & (last_lines < len(token_counts))
    )
    first_lines, last_lines = np.divmod(
        np.unique(first_lines[is_valid] * len(token_counts) + last_lines[is_valid]),
        len(token_counts),
    )
    same_doc = row_indices[first_lines] == row_indices[last_lines]
    return first_lines[same_doc], (last_lines - first_lines + 1)[same_doc]


def _hash_line_windows(
    passage_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per multi-line window, using the hash of its line sequence as the template. Skips blank lines."""
    for batch in batches:
        row_offset = 0
        for values in iter_slices(batch["text"]):
            tokens, token_counts, n_lines = _tokenize_lines(Texts.of(values))
            row_indices = ragged.parent_indices(n_lines)[token_counts > 0]
            line_nos = ragged.concat_ranges(0, n_lines)[token_counts > 0]
            token_counts = token_counts[token_counts > 0]
            line_hashes = segment_sums(
                _positional_hashes(tokens, ragged.concat_ranges(0, token_counts)),
                token_counts,
            )
            first_lines, window_sizes = _window_bounds(
                row_indices, token_counts, passage_tokens
            )
            line_indices = ragged.concat_ranges(first_lines, window_sizes)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices[first_lines] + row_offset),
                    "line_nos": ragged.pack(
                        line_nos[line_indices].astype(np.int32), window_sizes
                    ),
                    "template": segment_sums(
                        ragged.mix64(
                            line_hashes[line_indices]
                            + ragged.concat_ranges(0, window_sizes)
                        ),
                        window_sizes,
                    ),
                }
            )
            row_offset += len(values)


def _passage_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return one row per line of each window that may recur, with the same schema as ``extract_line_templates``."""
    keyed_docs = docs.select(document_key().alias("key"), "text")
    fields = [
        keyed_docs.schema["key"],
        *StructType.fromDDL("line_nos array<int>, template long"),
    ]
    windows = store(
        keyed_docs.mapInArrow(
            partial(_hash_line_windows, rules.passage_tokens), StructType(fields)
        ),
        "windows",
    )
    min_docs = F.lit(rules.min_passage_docs).cast("long")
    repeated_templates = (
        windows.groupBy("template")
        .count()
        .filter(F.col("count") >= min_docs)
        .select("template")
    )
    windows = store(
        join_group_aggregates(windows, repeated_templates, "template"),
        "repeated-windows",
    )
    return windows.select(
        "key",
        F.explode("line_nos").alias("line_no"),
        "template",
        min_docs.alias("needed"),
    )


def _lines_to_drop(
    lines: DataFrame, rules: TemplateRules, copies: DataFrame | None
) -> DataFrame:
    """Return the lines with a recurring template, excluding those retained by ``keep_first``."""
    rank = F.struct("key")
    is_retained = F.col("key") == F.col("first.key")
    if copies is not None:
        lines = lines.join(copies, "key", "left")
        rank = F.struct(
            F.expr("(key != leader) IS TRUE").alias("follows"), "key", "leader"
        )
        is_retained |= F.expr(
            f"(leader = first.leader AND n_members < {rules.min_docs}) IS TRUE"
        )
    template_docs = (
        lines.select("template", "needed", rank.alias("rank"))
        .distinct()
        .groupBy("template", "needed")
    )
    template_docs = template_docs.agg(
        F.count("*").alias("n_docs"), F.min("rank").alias("first")
    )
    recurring_lines = join_group_aggregates(
        lines,
        template_docs.filter("n_docs >= needed").select("template", "first"),
        "template",
    )
    return recurring_lines.filter(~is_retained) if rules.keep_first else recurring_lines


def _remove_lines(text_col: str, line_nos_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos_col
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return F.transform(F.array(F.split(text_col, "\n")), join_remaining_lines)[0]


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    output: str = "n_dropped_lines",
    load_bounds: tuple[int, int] = LEAF_LOAD_BOUNDS,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Remove recurring template lines and passages from ``text``, and add the removed line count as ``output``.

    Text is split on line feeds. Blank lines and null texts are preserved, and a text with all its lines removed
    becomes empty. Repeats within a single document do not make a template recurring. Rows with the same ``doc_id``
    and text count as one document and get the same result; null IDs sort last. ``load_bounds`` only affects the
    query plan.

    ``copies`` contains duplicate groups from ``simhash.find_duplicate_members``, of which the caller will keep only
    the leaders. Other members rank last when choosing the first document, so that no line is lost when they are
    dropped. In groups smaller than ``min_docs``, a line retained by one member is retained by all.
    """
    key_col = unique_column_name(docs, "key")
    line_nos_col = unique_column_name(docs, "numbers")
    lines = extract_line_templates(docs, rules, load_bounds).unionByName(
        _passage_lines(docs, rules)
    )
    dropped_lines = _lines_to_drop(lines, rules, copies)
    dropped_lines = dropped_lines.groupBy(F.col("key").alias(key_col)).agg(
        F.collect_set("line_no").alias(line_nos_col)
    )
    column_updates = {
        "text": F.when(F.isnull(line_nos_col), F.col("text")).otherwise(
            _remove_lines("text", line_nos_col)
        ),
        output: F.coalesce(F.array_size(line_nos_col), F.lit(0)).cast("long"),
    }
    joined = docs.withColumn(key_col, document_key()).join(
        force_shuffle_join(materialize(dropped_lines)), key_col, "left"
    )
    return joined.withColumns(column_updates).drop(key_col, line_nos_col)
