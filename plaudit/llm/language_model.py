"""Text scoring with a log-bilinear language model over an unbounded vocabulary.

The neural model predicts units: the most frequent words each get their own unit, and all other words are bucketed into
units by prefix. A token's probability is that of its unit given the preceding tokens, multiplied by its share of that
unit according to exact corpus-wide counts. Every probability is therefore normalised over all observed words.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.draws import DEFAULT_SEED, seeded_hash
from plaudit.learning.averaging import (
    MATRIX_ROWS,
    Weights,
    average_weights,
    matrix_to_batch,
)
from plaudit.llm.log_bilinear import (
    END,
    Groups,
    Tokens,
    init_weights,
    log_probabilities,
    train_epoch,
)
from plaudit.llm.saved_models import load_model, save_model
from plaudit.llm.texts import (
    add_computed_columns,
    limit_arrow_batch_size,
    run_offsets,
    run_sums,
    split_words,
    to_binary,
    to_bytes,
)
from plaudit.operators.joins import join_dimensions
from plaudit.runtime.batches import slice_batch
from plaudit.runtime.scratch import materialise
from plaudit.runtime.sizing import shuffle_partitions

# Words are never empty, so the empty string can serve as the end-of-text token.
END_TOKEN = ""
# Pseudocount added to every token, and assigned to one unseen word in each unit that can contain one.
SMOOTHING = 0.5
OTHER_WORDS, INITIAL_LETTERS = 1, 2
MAX_RESIDENT_WORD_BYTES = 64
COUNT_BUFFER_WORDS = 2**20


@dataclass(frozen=True)
class LanguageModelSettings:
    """The model has up to `word_units + initial_units` units; `groups` should be about the square root of that.

    Training makes one pass over the tokens, in shards of about `shard_tokens`. Counts for the `resident_words` most
    frequent words are broadcast and the rest are joined, which affects the query plan but not the scores.
    """

    context: int = 3
    dimensions: int = 16
    word_units: int = 4096
    initial_units: int = 256
    groups: int = 48
    noise_samples: int = 6
    learning_rate: float = 1.0
    shard_tokens: int = 500_000
    steps_per_shard: int = 100
    resident_words: int = 2**18
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.word_units + self.initial_units + self.groups >= 2**16 - 2:
            raise ValueError("units and groups are numbered in 16 bits")


@dataclass(frozen=True)
class UnitVocabulary:
    """The model's units and their smoothed counts (`mass`).

    Units are ordered as: end of text, other words, individual `words`, then word prefixes (`initials`).
    """

    words: list[str]
    initials: list[str]
    mass: np.ndarray
    groups: Groups

    def of(self, words: pa.Array) -> np.ndarray:
        word_id = pc.index_in(words, pa.array(self.words, words.type))
        prefix_id = pc.index_in(
            pc.utf8_slice_codeunits(words, 0, INITIAL_LETTERS),
            pa.array(self.initials, words.type),
        )
        unit_id = pc.add(
            pc.coalesce(word_id, pc.add(prefix_id, len(self.words))), OTHER_WORDS + 1
        )
        return unit_id.fill_null(OTHER_WORDS).to_numpy().astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `counts` holds each training `token` and `count`: `distinct_tokens` rows that sum to `tokens`."""

    counts: DataFrame
    resident_counts: pa.Table
    tokens: int
    distinct_tokens: int
    units: UnitVocabulary
    weights: Weights
    settings: LanguageModelSettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score` and `perplexity` per document.

        The tokens are the words of the full text, with A-Z lowercased, plus an end token; a null text has only the
        end token. `score` is the text's log10 probability, and `base_score` is the smoothed unigram baseline. Rows
        with a duplicate or null id are scored independently, and other columns are ignored.
        """
        scored = self._score_with_resident_words(docs.select("doc_id", "text")).drop(
            "text"
        )
        scored = materialise(
            scored.withColumn("row", F.monotonically_increasing_id()), "scored"
        )
        rare_counts = join_dimensions(
            scored.select("row", F.explode("rare").alias("token")), token=self.counts
        )
        gain = F.sum(F.log10(F.col("count") / SMOOTHING + 1))
        rare_stats = rare_counts.groupBy("row").agg(
            F.count("*").alias("rare_known"), gain.alias("rare_gain")
        )
        combined = (
            scored.drop("rare")
            .join(rare_stats, "row", "left")
            .fillna(0, ["rare_known", "rare_gain"])
        )

        gain = F.col("gain") + F.col("rare_gain")
        oov_log_prob = math.log10(
            SMOOTHING / (self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        )
        return combined.select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.col("rare_known")).alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (F.col("n_tokens") * oov_log_prob + gain).alias("base_score"),
            (F.col("if_unseen") + gain).alias("score"),
        ).withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Executors write the counts table, so it can be any size."""
        fields = {
            "tokens": self.tokens,
            "distinct_tokens": self.distinct_tokens,
            "words": self.units.words,
            "initials": self.units.initials,
            "settings": asdict(self.settings),
        }
        arrays = self.weights | {"mass": self.units.mass}
        save_model(spark, path, "language model", fields, arrays, counts=self.counts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        fields, weights = load_model(spark, path, "language model")
        settings = LanguageModelSettings(**fields["settings"])
        mass = weights.pop("mass")
        groups = Groups.by_frequency(mass / mass.sum(), settings.groups)
        units = UnitVocabulary(fields["words"], fields["initials"], mass, groups)
        counts = spark.read.parquet(f"{path}/counts")
        resident_counts = _get_top_words(counts, settings.resident_words)
        return cls(
            counts,
            resident_counts,
            fields["tokens"],
            fields["distinct_tokens"],
            units,
            weights,
            settings,
        )

    def _score_with_resident_words(self, docs: DataFrame) -> DataFrame:
        """Compute partial scores using the broadcast word counts.

        `if_unseen` is the score with every token treated as out of vocabulary, `gain` is the adjustment from the
        broadcast counts, and `rare` lists the words missing from those counts.
        """
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(
            self.resident_counts
        )
        units = self.units
        weights = self.weights
        context = self.settings.context
        end_count = units.mass[END] - SMOOTHING

        def score_texts(texts: pa.Array) -> list:
            unique_words, ids, lengths = split_words(texts)
            tokens = Tokens.of(units.of(unique_words)[ids], lengths, context)
            oov_scores = np.log10(SMOOTHING / units.mass)[tokens.stream[tokens.places]]
            oov_scores += log_probabilities(weights, units.groups, tokens) / math.log(
                10
            )

            counts = _lookup_counts(unique_words, broadcast_counts.value)
            is_rare = (counts == 0)[ids]
            rare_counts = run_sums(is_rare, lengths)
            gain = run_sums(
                np.log10(counts / SMOOTHING + 1)[ids], lengths
            ) + math.log10(end_count / SMOOTHING + 1)
            rare = pa.ListArray.from_arrays(
                run_offsets(rare_counts), unique_words.take(ids[is_rare])
            )
            return [
                lengths + 1,
                lengths - rare_counts + (end_count > 0),
                run_sums(oov_scores, lengths + 1),
                gain,
                rare,
            ]

        schema = "n_tokens bigint, known bigint, if_unseen double, gain double, rare array<string>"
        return add_computed_columns(docs, "text", score_texts, schema)


def _lookup_counts(unique_words: pa.Array, counts: pa.Table) -> np.ndarray:
    """Return each word's count, or 0 if missing. The hash table is built on `unique_words`, the smaller side."""
    indices = pc.index_in(counts["token"], unique_words)
    word_counts = np.zeros(len(unique_words), np.int64)
    word_counts[indices.drop_null().to_numpy()] = (
        counts["count"].filter(indices.is_valid()).to_numpy()
    )
    return word_counts


def fit_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Fit the model on every token of every `text`. `doc_id` is only used to assign documents to shards.

    Duplicate rows count each time. With empty input, an unseen word and the end token are equally likely.
    """
    counts = materialise(count_tokens(docs), "tokens")
    end_sum = F.sum(F.when(F.col("token") == END_TOKEN, F.col("count")))
    n_tokens, vocab_size, n_docs = (
        value or 0
        for value in counts.agg(F.sum("count"), F.count("*"), end_sum).first()
    )
    word_mass = n_tokens - n_docs + SMOOTHING * max(vocab_size - 1, 0)
    top_words = _get_top_words(
        counts, max(settings.resident_words, settings.word_units)
    )
    units = _build_unit_vocabulary(
        counts, top_words[: settings.word_units], n_docs, word_mass, settings
    )
    weights = _train(docs, units, n_tokens, settings)
    return LanguageModel(
        counts,
        top_words[: settings.resident_words],
        n_tokens,
        vocab_size,
        units,
        weights,
        settings,
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each `token` and its `count`, pre-aggregating within each task in bounded memory."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("token", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns({"count_sum": "count"}).to_batches(2**16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in (
            chunk for batch in batches for chunk in slice_batch(batch["text"])
        ):
            unique_words, ids, _ = split_words(texts)
            tokens = pa.concat_arrays(
                [unique_words, pa.array([END_TOKEN], unique_words.type)]
            )
            buffer.append(
                pa.table(
                    {"token": tokens, "count": np.append(np.bincount(ids), len(texts))}
                )
            )
            if sum(map(len, buffer)) >= COUNT_BUFFER_WORDS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial = (
        limit_arrow_batch_size(docs)
        .select("text")
        .mapInArrow(count_partition, "token string, count bigint")
    )
    return (
        partial.repartition("token").groupBy("token").agg(F.sum("count").alias("count"))
    )


def _get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent words. A histogram gives a count cutoff, which avoids ranking every word."""
    words = counts.filter(F.octet_length("token").between(1, MAX_RESIDENT_WORD_BYTES))
    histogram = (
        words.groupBy(F.floor(4 * F.log2("count")))
        .agg(F.min("count"), F.count("*"))
        .collect()
    )
    min_count, n_selected = 0, 0
    for _, bin_min, bin_size in sorted(histogram, reverse=True):
        if n_selected < limit:
            min_count = bin_min
            n_selected = n_selected + bin_size
    ranked = words.filter(F.col("count") >= min_count).orderBy(F.desc("count"), "token")
    return ranked.limit(limit).toArrow().combine_chunks()


def _build_unit_vocabulary(
    counts: DataFrame,
    top_words: pa.Table,
    n_docs: int,
    word_mass: float,
    settings: LanguageModelSettings,
) -> UnitVocabulary:
    words = {row["token"]: row["count"] + SMOOTHING for row in top_words.to_pylist()}
    unit_tokens = counts.sparkSession.createDataFrame(
        pa.table({"token": [END_TOKEN, *words]})
    )
    other_words = counts.join(F.broadcast(unit_tokens), "token", "left_anti")
    by_prefix = other_words.groupBy(
        F.substring("token", 1, INITIAL_LETTERS).alias("initials")
    )
    prefix_masses = by_prefix.agg(F.sum(F.col("count") + SMOOTHING).alias("mass"))
    prefixes = dict(
        prefix_masses.orderBy(F.desc("mass"), "initials")
        .limit(settings.initial_units)
        .collect()
    )
    remainder = word_mass - sum(words.values()) - sum(prefixes.values())
    mass = [
        n_docs + SMOOTHING,
        remainder + SMOOTHING,
        *words.values(),
        *(m + SMOOTHING for m in prefixes.values()),
    ]
    mass = np.array(mass)
    return UnitVocabulary(
        list(words),
        list(prefixes),
        mass,
        Groups.by_frequency(mass / mass.sum(), settings.groups),
    )


def _train(
    docs: DataFrame,
    units: UnitVocabulary,
    n_tokens: int,
    settings: LanguageModelSettings,
) -> Weights:
    """Train in phases, each of which trains one model replica per shard in parallel and averages their weights.

    The first phase has one shard, because replicas trained from random weights learn misaligned embedding dimensions.
    Each later phase has as many shards as all earlier ones combined, so any corpus needs at most a few dozen phases.
    """
    n_shards = math.ceil(n_tokens / settings.shard_tokens)
    weights = init_weights(
        units.groups, settings.context, settings.dimensions, settings.seed
    )
    if not n_shards:
        return weights

    def encode(texts: pa.Array) -> list:
        unique_words, ids, lengths = split_words(texts)
        return [to_binary(units.of(unique_words)[ids], lengths)]

    key = seeded_hash(settings.seed, "shard", "doc_id", "text")
    encoded = add_computed_columns(
        docs.select("text", key.alias("lot")), "text", encode, "units binary"
    ).drop("text")
    encoded = encoded.withColumn("shard", F.pmod("lot", F.lit(n_shards)).cast("int"))
    # A shard's phase is the bit length of its id.
    phase = F.length(F.ltrim(F.bin("shard"), F.lit("0")))
    encoded = materialise(
        encoded.withColumn("phase", phase), "encoded", partition_by=["phase"]
    )
    for phase in range((n_shards - 1).bit_length() + 1):
        n_partitions = min(
            2 ** max(phase - 1, 0), shuffle_partitions(docs.sparkSession)
        )
        phase_df = encoded.filter(F.col("phase") == phase).repartitionById(
            n_partitions, "shard"
        )
        weights = _train_phase(
            phase_df,
            weights,
            units.groups,
            settings.learning_rate / (phase + 1) ** 0.25,
            settings,
        )
    return weights


def _train_phase(
    df: DataFrame,
    weights: Weights,
    groups: Groups,
    lr: float,
    settings: LanguageModelSettings,
) -> Weights:
    def transpose(matrices: Weights) -> Weights:
        """Transpose each matrix, since Spark averages a few long rows much faster than many short ones."""
        return {
            name: np.ascontiguousarray(values.T) for name, values in matrices.items()
        }

    def train_shard(shard: pa.Table) -> pa.Table:
        data, lengths = to_bytes(shard.sort_by("lot")["units"].combine_chunks())
        tokens = Tokens.of(data.view(np.uint16), lengths // 2, settings.context)
        seed = [settings.seed, shard["shard"][0].as_py()]
        replica = train_epoch(
            weights,
            groups,
            tokens,
            settings.steps_per_shard,
            settings.noise_samples,
            lr,
            seed,
        )
        return pa.Table.from_batches(
            [
                matrix_to_batch(*item, len(tokens.places))
                for item in transpose(replica).items()
            ]
        )

    return transpose(
        average_weights(
            transpose(weights),
            df.groupBy("shard").applyInArrow(train_shard, MATRIX_ROWS),
        )
    )
