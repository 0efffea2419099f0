"""Profile the XML structure of an unfamiliar dump: the elements and attributes in its pages, and their values."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STAT_COLUMNS = ("n_pages", "n_nodes", "max_per_parent", "n_empty", "n_integer")
_INTEGER_PATTERN = re.compile("-?[0-9]{1,18}")


def _flatten_xml_nodes(page_xml: str) -> list[tuple[str, int, str | None]]:
    """Return each node's path, 1-based position among same-named siblings, and value (None if it has children)."""
    parser = expat.ParserCreate()
    nodes = []
    stack = [("", Counter(), [])]

    def start_element(name: str, attributes: dict[str, str]) -> None:
        parent_path, sibling_counts, _ = stack[-1]
        path = f"{parent_path}/{name}" if parent_path else name
        sibling_counts[name] += 1
        stack.append((path, Counter(), []))
        nodes.extend(
            (f"{path}/@{key}", 1, value)
            for key, value in attributes.items()
            if key.split(":")[0] != "xmlns"
        )

    def end_element(name: str) -> None:
        path, child_counts, text_chunks = stack.pop()
        nodes.append(
            (path, stack[-1][1][name], None if child_counts else "".join(text_chunks))
        )

    parser.StartElementHandler, parser.EndElementHandler, parser.buffer_text = (
        start_element,
        end_element,
        True,
    )
    parser.CharacterDataHandler = lambda text: stack[-1][2].append(text)
    parser.Parse(page_xml, True)
    return nodes


def _aggregate_path_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats_by_path = defaultdict(Counter)
        for nodes in map(_flatten_xml_nodes, batch["page_xml"].to_pylist()):
            for path in {path for path, *_ in nodes}:
                stats_by_path[path]["n_pages"] += 1
            for path, position, value in nodes:
                stats = stats_by_path[path]
                stats["n_nodes"] += 1
                stats["max_per_parent"] = max(stats["max_per_parent"], position)
                if value is not None:
                    stats["n_empty"] += not (value := value.strip(" \t\r\n"))
                    stats["n_integer"] += bool(_INTEGER_PATTERN.fullmatch(value))
        columns = {
            name: [stats[name] for stats in stats_by_path.values()]
            for name in _STAT_COLUMNS
        }
        yield pa.record_batch({"path": list(stats_by_path)} | columns)


def profile_paths(elements: DataFrame) -> DataFrame:
    """Count how often each ``path`` in well-formed ``page_xml`` occurs, repeats, and is empty or an integer.

    Each batch of pages is pre-aggregated before the shuffle.
    """
    schema = ", ".join(["path string", *(f"{name} bigint" for name in _STAT_COLUMNS)])
    agg_exprs = (
        F.max(name).cast("int") if name.startswith("max") else F.sum(name)
        for name in _STAT_COLUMNS
    )
    partial_stats = (
        elements.select("page_xml").dropna().mapInArrow(_aggregate_path_stats, schema)
    )
    return partial_stats.groupBy("path").agg(*agg_exprs).toDF("path", *_STAT_COLUMNS)
