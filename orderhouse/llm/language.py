"""Language identification with a string kernel.

The kernel measures similarity by the character n-grams, up to a maximum length, that two texts share
(Ionescu, Popescu and Cahill, EMNLP 2014). A one-vs-rest kernel ridge regression is fitted for each
language. The Nystroem approximation restricts the regression to the span of a few landmark passages,
so the normal equations have a fixed size and can be computed as sums over the training texts.
"""

import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm import documents
from orderhouse.llm.batches import map_texts, use_small_batches

UNDETERMINED = "und"
LANDMARK_CHARACTERS = 1000
_SNIPPET_CHARACTERS = 30
_MAX_PRESENCE_CELLS = 2**19
_TEXTS_PER_MATMUL = 256


class CharNgramHasher:
    """Hashes the character n-grams of a text into distinct, sorted 32-bit values.

    Text is lowercased, and characters other than letters and combining marks are treated as spaces.
    """

    def __init__(self, longest_ngram: int):
        self._longest = longest_ngram
        self._readings = np.empty(0, np.uint32)

    def __call__(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        if (required_size := int(code_points.max()) + 1) > len(self._readings):
            uncached = range(len(self._readings), required_size)
            normalized = [
                cp if unicodedata.category(chr(cp))[0] in "LM" else ord(" ")
                for cp in uncached
            ]
            self._readings = np.append(self._readings, np.array(normalized, np.uint32))
        characters = self._readings.take(code_points)

        hashes = np.zeros(len(characters) + 1, np.uint32)
        ngrams = []
        for start in range(self._longest):
            hashes = (hashes[:-1] + characters[start:]) * np.uint32(0x9E3779B1)
            ngrams.append(hashes)
        sorted_hashes = np.sort(np.concatenate(ngrams))
        return sorted_hashes.compress(
            np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
        )


@dataclass(frozen=True)
class Landmarks:
    """The landmarks' n-gram vocabulary, with a bitmap of the landmarks containing each n-gram."""

    ngrams: np.ndarray
    presence: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ngram_sets: list[np.ndarray]) -> "Landmarks":
        ngrams = np.unique(np.concatenate(ngram_sets))
        presence = np.zeros((len(ngrams), (len(ngram_sets) + 7) // 8), np.uint8)
        for i, ngram_set in enumerate(ngram_sets):
            presence[_places(ngram_set, ngrams), i // 8] |= 128 >> i % 8
        return cls(
            ngrams, presence, np.sqrt([len(ngram_set) for ngram_set in ngram_sets])
        )

    def kernel(self, ngram_set: np.ndarray) -> np.ndarray:
        """Count the n-grams shared with each landmark, normalized so identical texts score 1."""
        bits = np.unpackbits(
            self.presence[_places(ngram_set, self.ngrams)], 1, len(self.norms)
        )
        return bits.sum(axis=0, dtype=np.uint16) / (
            self.norms * np.sqrt(len(ngram_set))
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Predicts ``und`` for every text if ``languages`` is empty.

    ``weights`` is the landmark presence matrix multiplied by the regression coefficients, so
    multiplying a text presence matrix by it equals multiplying kernel values by the coefficients.
    """

    languages: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray
    longest_ngram: int

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return raw regression scores per text and language, near 1 for the text's language."""
        ngram_sets = map(
            CharNgramHasher(self.longest_ngram), (text.as_py() for text in texts)
        )
        batch_outputs = [np.empty((0, len(self.languages)))]
        for batch in batched(ngram_sets, _MAX_PRESENCE_CELLS // len(self.ngrams) + 1):
            presence = np.zeros((len(batch), len(self.ngrams)))
            for row, ngram_set in zip(presence, batch):
                row[_places(ngram_set, self.ngrams)] = len(ngram_set) ** -0.5
            batch_outputs.append(presence @ self.weights)
        return np.vstack(batch_outputs)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
            outputs = self.outputs(texts.filter(has_letter))
            clipped_outputs = np.maximum(outputs, np.finfo(float).tiny)
            labels[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[has_letter] = clipped_outputs.max(axis=1) / clipped_outputs.sum(
                axis=1
            )
        columns = [pa.array(labels, pa.string()), pa.array(scores.round(6))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    labelled_df: DataFrame,
    *,
    max_rows: int = 20_000,
    landmarks: int = 256,
    longest_ngram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a classifier on the ``text`` and ``lang`` columns of at most ``max_rows`` documents.

    Documents are sampled by a hash of ``doc_id``, balanced across languages as far as the data
    allows. The first ``landmarks`` documents each supply one landmark passage, which also limits
    the number of languages. Rows with a null id, a null label or no letters are ignored, and
    duplicates count once.
    """
    sample_df = _sample_by_language(labelled_df, max_rows, max_languages=landmarks)
    passage = F.substring("text", _passage_start(), LANDMARK_CHARACTERS)
    passages = (
        sample_df.select("turn", passage.alias("text"))
        .orderBy("turn", "text")
        .take(landmarks)
    )
    if not passages:
        return LanguageModel(
            (), np.empty(0, np.uint32), np.empty((0, 0)), longest_ngram
        )
    languages = sorted(
        row.lang for row in sample_df.select("lang").distinct().collect()
    )
    ngram_sets = list(
        map(CharNgramHasher(longest_ngram), (row.text for row in passages))
    )
    basis = Landmarks.of(ngram_sets)

    equations = _compute_normal_equations(sample_df, basis, languages, longest_ngram)
    gram_matrix, targets = np.hsplit(equations, [len(ngram_sets)])
    penalty = ridge * np.array([basis.kernel(ngram_set) for ngram_set in ngram_sets])
    coefficients = np.linalg.lstsq(gram_matrix + penalty, targets, rcond=1e-12)[0]

    weights = np.zeros((len(basis.ngrams), len(languages)))
    for ngram_set, row in zip(ngram_sets, coefficients / basis.norms[:, None]):
        weights[_places(ngram_set, basis.ngrams)] += row
    return LanguageModel(tuple(languages), basis.ngrams, weights, longest_ngram)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row, using the full text and no shuffle.

    ``score`` is the predicted language's share of the positive outputs. Ties are broken
    alphabetically. Null texts and texts without letters get ``und`` with score 0. Rows with a null
    or duplicate id are classified normally.
    """
    predictions_df = docs_df.select(
        documents.doc_id(), _predict_language(docs_df, model).alias("p")
    )
    return predictions_df.select("doc_id", "p.*")


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that contain a letter and have a language score of at least ``min_score``.

    A model with no languages cannot score texts, so it keeps every row that contains a letter.
    """
    if not model.languages:
        return docs_df.filter(_has_letter())
    score = _predict_language(docs_df, model)["score"]
    return docs_df.filter(_has_letter() & (score >= min_score))


def _predict_language(docs_df: DataFrame, model: LanguageModel) -> Column:
    """Return a struct column with the predicted language and its score.

    The model is sent to every task. Its size is bounded by the number and length of its landmarks.
    """
    use_small_batches(docs_df.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict(documents.text())


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def _passage_start() -> Column:
    n_starts = F.greatest(F.length("text") - LANDMARK_CHARACTERS, F.lit(0)) + 1
    return F.pmod(F.hash("text"), n_starts) + 1


def _sample_by_language(
    labelled_df: DataFrame, max_rows: int, max_languages: int
) -> DataFrame:
    """Return a deterministic sample stratified by language.

    Each row gets a sort key, ``turn``, between 0 and its language's row count. The lowest are kept.
    """
    df = labelled_df.select(documents.doc_id(), "text", F.col("lang").cast("string"))
    df = df.dropna(subset=["doc_id", "lang"])
    lang_counts = df.groupBy("lang").count().take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"More languages than the {max_languages} landmarks can stand for"
        )
    count_map = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    ).cast("map<string,long>")
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    # Each language has about one row per unit of `turn`, so rows past max_rows can skip the sort.
    df = df.withColumn("turn", uniform_hash * count_map[F.col("lang")]).filter(
        F.col("turn") < max_rows
    )
    (cutoff,) = (
        df.select("turn").orderBy("turn").limit(max_rows).agg(F.max("turn")).first()
    )
    sample_df = df.filter((F.col("turn") <= F.lit(cutoff)) & _has_letter())
    return sample_df.select("turn", "lang", documents.text())


def _compute_normal_equations(
    sample_df: DataFrame, basis: Landmarks, languages: list[str], longest_ngram: int
) -> np.ndarray:
    """Compute ``K'[K Y]`` from the sample's kernel values ``K`` and one-vs-rest targets ``Y``.

    A snippet of each text is added as an extra example so short texts are not out of distribution.
    """
    n_landmarks = len(basis.norms)
    n_cols = len(basis.norms) + len(languages)

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        hasher = CharNgramHasher(longest_ngram)
        targets = dict(zip(languages, np.eye(len(languages))))
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                start = zlib.crc32(text.encode()) % max(
                    len(text) - _SNIPPET_CHARACTERS, 1
                )
                for example in (text, text[start : start + _SNIPPET_CHARACTERS]):
                    yield np.append(basis.kernel(hasher(example)), targets[lang])

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_landmarks, n_cols))
        for block in map(np.array, batched(iter_examples(batches), _TEXTS_PER_MATMUL)):
            sums += block[:, :n_landmarks].T @ block
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": sums.flat[nonzero_indices]}
        )

    distinct_df = sample_df.select("lang", "text").distinct()
    partial_sums_df = map_texts(distinct_df, sum_products, "cell long, value double")
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    equations = np.zeros((n_landmarks, n_cols))
    equations.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return equations


def _places(ngram_set: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the indices of the n-grams in the sorted ``vocabulary``, skipping unknown ones."""
    indices = np.minimum(np.searchsorted(vocabulary, ngram_set), len(vocabulary) - 1)
    return indices[vocabulary[indices] == ngram_set]
