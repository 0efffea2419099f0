"""A persistent MinHash index that streaming jobs query for each batch without rehashing indexed sets."""

import hashlib
import json
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from twinsift.frames import MAX_BROADCAST_KEYS, filter_by_keys
from twinsift.operators.similarity.buckets import join_across
from twinsift.operators.similarity.corpus import Corpus
from twinsift.operators.similarity.lsh import (
    Banding,
    build_lsh_index,
    index_to_keyed_sets,
)
from twinsift.runtime import run_concurrently, materialize_and_count
from twinsift.settings import SearchSettings
from twinsift.sources.files import list_names, write_text
from twinsift.sources.stored_tables import AppendTable


class StoredIndex:
    """Stores every distinct set seen so far and an inverted index from band keys to set IDs.

    Band keys are comparable only under identical settings, so the settings are saved in the index folder and
    validated when the index is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        element_type: str,
        settings: SearchSettings,
    ):
        self.spark = spark
        self.settings = settings
        self.banding = Banding.of(settings)
        schema = f"set_id binary, scope int, elements array<{element_type}>, sketch array<bigint>, keys array<bigint>"
        self.sets = AppendTable(spark, f"{folder}/sets", schema)
        self.holders = AppendTable(
            spark, f"{folder}/holders", "key bigint, set_id binary"
        )
        index_settings = asdict(replace(settings, num_partitions=0)) | asdict(
            self.banding
        )
        _record_or_validate_settings(
            spark, f"{folder}/_settings", json.dumps(index_settings, indent=2)
        )

    def _keyed(self, sets: DataFrame) -> DataFrame:
        return build_lsh_index(
            sets.select("set_id", "scope", "elements"), self.banding, self.settings
        )

    def add(self, corpus: Corpus, version: int) -> None:
        """Add the sets from ``corpus`` that are not yet indexed."""
        new_sets, n_new_sets = materialize_and_count(
            self._keyed(self.sets.unseen(corpus.sets, ["set_id"], version))
        )
        if n_new_sets:
            postings = new_sets.selectExpr("explode(keys) AS key", "set_id")
            run_concurrently(
                self.spark,
                lambda: self.sets.commit(new_sets, version),
                lambda: self.holders.commit(postings, version),
            )

    def search(self, corpus: Corpus) -> tuple[DataFrame, int]:
        """Return the matches between corpus sets and similar indexed sets (side ``b``), and the match count.

        Only sets that share a band key with the corpus are fetched. For a large corpus, the stored keys are scanned
        and prefiltered so that few non-matching rows are shuffled.
        """
        query_index = self._keyed(corpus.sets)
        max_distance = self.settings.max_distance
        band_keys = query_index.selectExpr("explode(keys) AS key")
        n_keys = corpus.n_sets * self.banding.bands
        if n_keys <= MAX_BROADCAST_KEYS:
            postings = self.holders.lookup(band_keys, n_keys)
        else:
            postings = filter_by_keys(self.holders.read(), band_keys, n_keys)
        candidates = index_to_keyed_sets(
            *materialize_and_count(
                self.sets.lookup(
                    *materialize_and_count(postings.select("set_id").distinct())
                )
            ),
            self.banding,
            max_distance,
        )
        matches = join_across(
            index_to_keyed_sets(query_index, corpus.n_sets, self.banding, max_distance),
            candidates,
            inclusive=False,
        )
        return materialize_and_count(
            matches.select("set_id_a", "set_id_b", "jaccard_dist")
        )


def _record_or_validate_settings(
    spark: SparkSession, folder: str, settings_json: str
) -> None:
    file_name = f"{hashlib.sha256(settings_json.encode()).hexdigest()[:16]}.json"
    existing_files = list_names(spark, folder)
    if not existing_files:
        write_text(spark, f"{folder}/{file_name}", settings_json)
    elif existing_files != [file_name]:
        raise ValueError(
            f"the index was built with other settings, see {folder}/{existing_files[0]}"
        )
