"""Two-stage language identification: classify the family, then the language within it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.llm.corpus import select_id_and_text, id_hash_bucket, read_documents
from coldstore.llm.samples import SampleLimits, sample_balanced
from coldstore.llm.svm import OneVersusOne
from coldstore.llm.texts import (
    GOLDEN_RATIO_64,
    TextArray,
    flatten_to_bytes,
    get_parent_indices,
    pack_byte_ngrams,
    slice_batches,
)
from coldstore.llm.workers import Batches, map_batches

UNDETERMINED = "und"

# Language families by ISO 639-1 code. Unlisted labels are grouped into an "other" family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "austronesian": ("id", "ms", "tl"),
}

NGRAM_SIZES = (2, 3, 4)
FEATURE_BITS = 12


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus one language classifier per family.

    Each language classifier is trained only on its own family, so it learns the features that
    distinguish closely related languages.
    """

    family: OneVersusOne
    within: Mapping[str, OneVersusOne]

    def predict(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and score, the product of both stages' confidences."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.within:
            return languages, scores
        features = _extract_features(texts)
        has_letter = _has_letter(texts)
        families, family_scores = self.family.predict(features)
        for family, classifier in self.within.items():
            in_family = has_letter & (families == family)
            languages[in_family], language_scores = classifier.predict(
                features[in_family]
            )
            scores[in_family] = family_scores[in_family] * language_scores
        return languages, scores


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on `text` and `lang` from a language-balanced sample capped by `limits`.

    Rows with a null id, a null language or no letters in the text are ignored.
    """
    sample = sample_balanced(
        docs, docs.select("doc_id", F.col("lang").alias("label")), limits
    )
    sample = sample.filter(_has_letter(sample["text"]))
    chunks = [
        _extract_features(batch["text"])
        for batch in slice_batches([sample], 1 << FEATURE_BITS)
    ]
    features = np.concatenate([np.empty((0, 1 << FEATURE_BITS), np.float32), *chunks])
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    languages = np.array(sample["label"].to_pylist(), object)
    family_labels = np.array(
        [family_by_language.get(language, "other") for language in languages], object
    )
    classifiers = {
        name: OneVersusOne.fit(
            features[family_labels == name], languages[family_labels == name]
        )
        for name in set(family_labels)
    }
    return LanguageModel(OneVersusOne.fit(features, family_labels), classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` for the full text, and a `score` from 0 to 1 for each row.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model had no
    training data. Duplicate rows and rows with a null id are processed normally. Other columns are
    ignored. No shuffle is needed; the broadcast model takes 16 KB per pair of classes.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, lang_pred string, score double"
    return map_batches(
        select_id_and_text(docs), partial(_predict_batches, broadcast_model), schema
    )


def _predict_batches(model: Broadcast, batches: Batches) -> Batches:
    for docs in slice_batches(batches, 1 << FEATURE_BITS):
        languages, scores = model.value.predict(docs["text"])
        languages = pa.array(languages, pa.string())
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "lang_pred": languages, "score": scores}
        )


def _has_letter(texts: TextArray) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _extract_features(texts: TextArray) -> np.ndarray:
    """Return a unit vector per text: square roots of hashed byte n-gram relative frequencies."""
    data, offsets = flatten_to_bytes(
        pc.utf8_lower(texts), b" ", b" " + bytes(max(NGRAM_SIZES) - 1)
    )
    packed = pack_byte_ngrams(data, max(NGRAM_SIZES))
    row_offsets = get_parent_indices(offsets) << FEATURE_BITS
    counts = np.zeros(len(texts) << FEATURE_BITS, np.float32)
    for size in NGRAM_SIZES:
        ngrams = packed & np.uint64((1 << 8 * size) - 1)
        buckets = (ngrams * GOLDEN_RATIO_64 >> np.uint64(64 - FEATURE_BITS)).view(
            np.int64
        )
        counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 20% marked `held_out` from training."""
    docs = read_documents(spark, data_dir)
    held_out = id_hash_bucket(5) == 0
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
