"""Job settings and their defaults."""

from dataclasses import dataclass

# Search defaults.
NUM_FEATURES = 262144
MIN_TOKEN_LENGTH = 2
NUM_HASH_TABLES = 5
MAX_DISTANCE = 0.3
SEED = 42

# Default distance threshold for word-level text comparison.
COMPARE_DISTANCE = 0.5

# Defaults for the accuracy job, the scaling job and the pair report.
MAX_EVALUATED_DOCS = 400
SCALING_FRACTIONS = (0.01, 0.02, 0.05, 0.1)
MAX_REPORTED_PAIRS = 100

# Maximum target fraction for a scaling study. Larger targets fall back to the fixed small fractions.
MAX_STUDIED_FRACTION = 0.1
SMALL_STUDY_FRACTIONS = (0.01, 0.02, 0.05)

# Parameter values compared in the planning reports.
FEATURE_SIZE_CHOICES = (65536, 131072, 262144, 524288)
HASH_TABLE_CHOICES = tuple(range(1, 21))
THRESHOLD_PCT_CHOICES = tuple(range(5, 101, 5))


@dataclass(frozen=True)
class ArticleFilter:
    """Criteria for selecting pages as articles. A ``namespace`` of ``None`` matches any known namespace."""

    namespace: int | None = 0
    min_text_length: int = 50
    drop_redirects: bool = True


@dataclass(frozen=True)
class SearchSettings:
    """Configuration for a near-duplicate pair search.

    ``num_hash_tables`` controls recall: a pair at exactly ``max_distance`` is missed with probability at most
    ``max_distance ** num_hash_tables``, and closer pairs less often. ``rows_per_band`` trades hashing cost against
    comparison cost and is derived from the threshold if omitted. Whether a pair is found depends only on these
    settings and its two sets. A ``num_partitions`` of 0 preserves the input partitioning.
    """

    sample_fraction: float = 1.0
    num_partitions: int = 0
    num_features: int = NUM_FEATURES
    min_token_length: int = MIN_TOKEN_LENGTH
    num_hash_tables: int = NUM_HASH_TABLES
    rows_per_band: int | None = None
    max_distance: float = MAX_DISTANCE
    seed: int = SEED
    article_rule: ArticleFilter = ArticleFilter()

    def __post_init__(self) -> None:
        for name in (
            "num_features",
            "min_token_length",
            "num_hash_tables",
            "rows_per_band",
        ):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, got {value}")
        for name in ("sample_fraction", "num_partitions"):
            if not getattr(self, name) >= 0:
                raise ValueError(
                    f"{name} must not be negative, got {getattr(self, name)}"
                )
        validate_distance(self.max_distance)


def validate_distance(max_distance: float) -> None:
    """Raise ``ValueError`` if the threshold is outside the Jaccard distance range [0, 1]."""
    if not 0 <= max_distance <= 1:
        raise ValueError(f"max_distance must lie between 0 and 1, got {max_distance}")


def study_fractions(sample_fraction: float) -> list[float]:
    """Return the default sample fractions for a scaling study ahead of a run on ``sample_fraction``."""
    if sample_fraction > MAX_STUDIED_FRACTION:
        return list(SMALL_STUDY_FRACTIONS)
    return [round(sample_fraction / 2**exponent, 4) for exponent in (2, 1, 0)]
