"""A toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Unlabelled text is a mix of toxic and non-toxic text with a known class prior. The negative-class risk is therefore
estimated as the risk on unlabelled text minus the prior-weighted risk on toxic text. This estimate only becomes
negative through overfitting, so training takes a gradient ascent step on it whenever it does.

Features are whole words and word prefixes, which match inflected forms. Feature weights are max-pooled per text,
so one insult is enough even if it never appeared alone in training, and scores do not accumulate with length.
Spark counts all features in the training sample and selects the candidates; NumPy fits their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions import ragged
from twinsift.llm.columns import with_batch_columns
from twinsift.llm.hashing import P1, uint64_windows, xxh64
from twinsift.llm.sampling import distinct_sample
from twinsift.llm.texts import Texts, byte_lookup_table, iter_slices
from twinsift.runtime import store

PREFIX_LENGTHS = range(4, 13)
WORD_BYTES = byte_lookup_table(
    (ascii_lowercase + digits).encode() + bytes(range(128, 256))
)
FILTER_BITS = 18
# The low bits of a feature code store the prefix length, or all ones for a whole word.
LENGTH_BITS = 15

# Select features in descending precision tiers so that a low-precision feature cannot mask a high-precision one.
PRECISION_TIERS = (0.8, 0.4)
# Cap on a feature's initial score, and the softmax temperature that splits a text's gradient across its features.
MAX_INITIAL_SCORE = 0.9
SOFTNESS = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters.

    Training uses at most ``max_positives`` and ``max_unlabelled`` distinct texts, sampled by hash. A feature
    associated with toxic text gets a weight only if its log-likelihood ratio is at least ``min_evidence``.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 30_000
    min_evidence: float = 10.0
    n_steps: int = 150
    learning_rate: float = 0.05


def _extract_features(
    values: pa.LargeBinaryArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and feature codes, first for lowercased whole words and then for each prefix length."""
    texts = Texts.of(
        pc.utf8_lower(values.view(pa.large_string())).view(pa.large_binary())
    )
    mask = WORD_BYTES[texts.data]
    windows = uint64_windows(texts.data)
    # Treat Latin-1 symbols and Unicode general punctuation as word separators, like ASCII punctuation.
    latin1 = np.flatnonzero(texts.data == 0xC2)
    punct = np.flatnonzero(texts.data == 0xE2)
    mask[latin1[:, None] + np.arange(2)] = mask[
        punct[texts.data[punct + 1] == 0x80, None] + np.arange(3)
    ] = False
    words = texts.runs(mask)
    rows = ragged.parent_indices(words.per_text)
    yield rows, xxh64(texts.data, words.starts, words.lengths).view(
        np.int64
    ) | LENGTH_BITS
    for length in PREFIX_LENGTHS:
        word_idx = np.flatnonzero(words.lengths > length)
        codes = 0
        for offset in range(0, length, 8):
            codes = (
                codes
                + (
                    windows[words.starts[word_idx] + offset]
                    & (256 ** min(length - offset, 8) - 1)
                )
            ) * P1
        yield rows[word_idx], codes.view(np.int64) & ~LENGTH_BITS | length


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the positive and unlabelled texts that contain each feature, per slice."""
    for batch in batches:
        positive = batch["positive"].to_numpy(zero_copy_only=False)
        for values in iter_slices(batch["text"]):
            for rows, codes in _extract_features(values):
                codes, feature_idx = np.unique(codes, return_inverse=True)
                pair_keys = np.sort(feature_idx * len(values) + rows)
                feature_idx, rows = np.divmod(
                    pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(values)
                )
                counts = np.bincount(
                    2 * feature_idx + positive[rows], minlength=2 * len(codes)
                )
                yield pa.record_batch(
                    {
                        "code": codes,
                        "n_positive": counts[1::2],
                        "n_unlabelled": counts[::2],
                    }
                )
            positive = positive[len(values) :]


def _match_known_features(
    known: np.ndarray, values: pa.LargeBinaryArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, feature index) matches against ``known``, which must be sorted ascending."""
    prefilter = np.zeros(1 << FILTER_BITS, bool)
    prefilter[known >> (64 - FILTER_BITS)] = True
    pair_keys = []
    for rows, codes in _extract_features(values):
        candidate_idx = np.flatnonzero(prefilter[codes >> (64 - FILTER_BITS)])
        feature_idx = np.searchsorted(known[:-1], codes[candidate_idx])
        pair_keys.append(
            (rows[candidate_idx] * len(known) + feature_idx)[
                known[feature_idx] == codes[candidate_idx]
            ]
        )
    return np.divmod(np.unique(np.concatenate(pair_keys)), len(known))


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature ``codes``, their log-odds ``weights``, and the ``floor`` log-odds for texts that match none."""

    codes: np.ndarray
    weights: np.ndarray
    floor: float

    def scores(self, values: pa.LargeBinaryArray) -> np.ndarray:
        """Return the toxicity score of each text in a slice."""
        rows, feature_idx = _match_known_features(self.codes, values)
        return _sigmoid(
            _max_weight_per_text(
                rows, self.weights[feature_idx], self.floor, len(values)
            )
        )


def _max_weight_per_text(
    rows: np.ndarray, weights: np.ndarray, floor: float, n_texts: int
) -> np.ndarray:
    max_weights = np.full(n_texts, floor)
    np.maximum.at(max_weights, rows, weights)
    return max_weights


def _log_odds(probability: float | np.ndarray) -> np.ndarray:
    return np.log((probability + 1e-12) / (1 - probability + 1e-12))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _sample_texts(docs: DataFrame, size: int, positive: bool) -> DataFrame:
    texts = docs.select(F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"))
    return distinct_sample(texts, "text", size).withColumn("positive", F.lit(positive))


def _select_candidate_features(
    sample: DataFrame, positive_rate: float, prior: float
) -> np.ndarray:
    """Return the sorted codes of features that occur in at least two toxic texts and meet the lowest precision tier."""
    counts = sample.mapInArrow(
        _document_frequencies, "code long, n_positive long, n_unlabelled long"
    ).groupBy("code")
    counts = counts.agg(
        F.sum("n_positive").alias("seen"), F.sum("n_unlabelled").alias("others")
    )
    n_positive = F.col("seen")
    n_unlabelled = F.col("others")
    is_precise = n_positive * (prior / positive_rate) >= n_unlabelled * (
        min(PRECISION_TIERS) / (1 - positive_rate)
    )
    return np.sort(
        counts.filter((n_positive >= 2) & is_precise)
        .select("code")
        .toArrow()["code"]
        .to_numpy()
    )


def risk_gradient(scores: np.ndarray, positive: np.ndarray, prior: float) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under sigmoid loss with respect to each text's margin."""
    positive_weights = np.where(positive, prior / np.count_nonzero(positive), 0)
    negative_weights = np.where(
        positive, -positive_weights, 1 / np.count_nonzero(~positive)
    )
    direction = (
        negative_weights - positive_weights
        if negative_weights @ scores >= 0
        else -negative_weights
    )
    return direction * scores * (1 - scores)


def _feature_index_lists(
    known: np.ndarray, values: pa.LargeBinaryArray
) -> dict[str, pa.Array]:
    rows, feature_idx = _match_known_features(known, values)
    return {
        "places": ragged.pack(
            feature_idx.astype(np.int32), np.bincount(rows, minlength=len(values))
        )
    }


@dataclass(frozen=True)
class _Examples:
    """The training sample as a sparse matrix: ``rows`` indexes the texts and ``places`` the candidate ``codes``.

    ``distinct`` is false for unlabelled duplicates of positive texts, so they do not count as negative evidence.
    """

    codes: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    positive: np.ndarray
    distinct: np.ndarray
    prior: float

    @classmethod
    def of(cls, sample: DataFrame, codes: np.ndarray, prior: float) -> "_Examples":
        indexed = with_batch_columns(
            sample,
            "text",
            "places array<int>",
            lambda: partial(_feature_index_lists, codes),
        )
        table = (
            indexed.drop("text")
            .toArrow()
            .sort_by([("draw", "ascending"), ("positive", "ascending")])
        )
        (feature_idx, sizes), positive = (
            ragged.unpack(table["places"]),
            table["positive"].to_numpy(),
        )
        distinct = positive | ~np.isin(table["draw"], table["draw"].filter(positive))
        return cls(
            codes, ragged.parent_indices(sizes), feature_idx, positive, distinct, prior
        )

    def _counts(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.places, mask[self.rows], len(self.codes)) + 1e-9

    def _precision(self) -> np.ndarray:
        """Estimate each feature's precision, P(toxic | feature), using Bayes' rule."""
        toxic_freq, base_freq = (
            self._counts(mask) / np.count_nonzero(mask)
            for mask in (self.positive, ~self.positive)
        )
        return self.prior * toxic_freq / base_freq

    def _evidence(self, mask: np.ndarray) -> np.ndarray:
        """Return each feature's log-likelihood ratio for association with toxic text, over the rows in ``mask``."""
        base_rate = (np.count_nonzero(mask & self.positive) + 0.5) / (
            np.count_nonzero(mask) + 1
        )
        n_pos = self._counts(mask & self.positive)
        n_unl = self._counts(mask & ~self.positive)
        rate = n_pos / (n_pos + n_unl)
        return (rate > base_rate) * (
            n_pos * np.log(rate / base_rate)
            + n_unl * np.log((1 - rate) / (1 - base_rate))
        )

    def screened(self, min_llr: float) -> np.ndarray:
        """Return a mask of features selected greedily by log-likelihood ratio (LLR), preferring longer ones on ties.

        A feature must reach ``min_llr`` on the uncovered texts, or still reach it when the texts of any single selected
        feature are excluded. The harmless words in a heavily duplicated toxic text pass neither test.
        """
        selected = np.zeros(len(self.codes), bool)
        uncovered = self.distinct
        llr = self._evidence(self.distinct)
        for eligible in (self._precision() >= tier for tier in PRECISION_TIERS):
            while (gains := eligible * np.maximum(self._evidence(uncovered), llr)).max(
                initial=0
            ) >= min_llr:
                tied = np.flatnonzero(gains == gains.max())
                best = tied[np.argsort(self.codes[tied] & LENGTH_BITS, stable=True)[-1]]
                mask = self.distinct.copy()
                mask[self.rows[self.places == best]] = False
                selected[best], uncovered, llr = (
                    True,
                    uncovered & mask,
                    np.minimum(llr, self._evidence(mask)),
                )
        return selected

    def fitted(self, selected: np.ndarray, config: TrainingConfig) -> ToxicityModel:
        """Minimise the risk with Adam, initialising each selected feature's weight from its precision."""
        rows = self.rows[selected[self.places]]
        feature_idx = self.places[selected[self.places]]
        n = len(self.codes)
        log_odds = _log_odds(
            np.append(self._precision().clip(self.prior, MAX_INITIAL_SCORE), self.prior)
        )
        mean, mean_sq = np.zeros(n + 1), np.zeros(n + 1)
        for step in range(1, config.n_steps + 1):
            margins = _max_weight_per_text(
                rows, log_odds[feature_idx], log_odds[n], len(self.positive)
            )
            margin_grad = risk_gradient(_sigmoid(margins), self.positive, self.prior)
            exps = np.exp((log_odds[feature_idx] - margins[rows]) / SOFTNESS)
            weight_grad = np.bincount(
                feature_idx, margin_grad[rows] * exps / np.bincount(rows, exps)[rows], n
            )
            gradient = np.append(weight_grad, margin_grad.sum() - weight_grad.sum())
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.99 * mean_sq + 0.01 * gradient**2
            log_odds -= (
                config.learning_rate
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-12)
            )
            log_odds = log_odds.clip(log_odds[n])
        return ToxicityModel(self.codes[selected], log_odds[:n][selected], log_odds[n])


def train_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` of confirmed toxic rows and of unlabelled rows, whose toxic fraction is ``prior``.

    Each input is deduplicated by text. If either is empty, or the prior is 0 or 1, the model always predicts the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"prior must lie between 0 and 1, got {prior}")
    samples = _sample_texts(positives, config.max_positives, True), _sample_texts(
        unlabelled, config.max_unlabelled, False
    )
    sample = store(samples[0].union(samples[1]), "toxicity-sample")
    positive_rate = sample.agg(F.avg(F.col("positive").cast("double"))).first()[0]
    if positive_rate in (None, 0, 1) or prior in (0, 1):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _log_odds(prior))
    examples = _Examples.of(
        sample, _select_candidate_features(sample, positive_rate, prior), prior
    )
    return examples.fitted(examples.screened(config.min_evidence), config)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 that depends only on the row's full ``text``; higher means more likely toxic.

    A toxic word counts as much in a long text as in a short one. A null or empty text gets the model's lowest score.
    """
    text = F.make_valid_utf8("text")
    return with_batch_columns(
        docs,
        text,
        "score double",
        lambda: lambda values: {"score": model.scores(values)},
    )
