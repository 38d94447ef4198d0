"""Span-level language identification for mixed-language text.

Each word's Unicode script determines its candidate languages. A naive Bayes model of character
n-grams scores the word for each candidate, and Viterbi decoding picks the most likely label
sequence for the whole text, with a penalty for every language switch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoylens.errors import ConfigurationError
from decoylens.llm import arrays
from decoylens.llm.corpus import row_key, text_or_empty
from decoylens.llm.scripts import N_SCRIPTS, character_tables
from decoylens.llm.viterbi import viterbi_decode

UNDETERMINED = "und"

# Together these cap the size of the model sent to executors at 128 MB.
MAX_LANGUAGES = 256
_SLOT_BITS = 17

_SLOTS = 1 << _SLOT_BITS
_MAX_NGRAM_SIZE = 3
_SMOOTHING = 0.05

# A language is a candidate for any script that covers at least this fraction of its training words.
_MIN_SCRIPT_SHARE = 0.01

# Floor on a candidate's per-word score, so a single proper noun never forces a language switch.
_MIN_WORD_SCORE = -8.0
_EXCLUDED_SCORE = -1e4

_TRAINING_CHUNK_BYTES = 4 << 20

# Scoring batch size, measured as bytes of text times number of languages.
_SCORING_CELLS = 24 << 20

_PREDICTION_SCHEMA = "lang string, score double, spans array<struct<start: long, stop: long, lang: string>>"

LookupTables = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of each n-gram hash slot, and a mask of the scripts used."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray


def train(docs: DataFrame, sample_documents: int = 10_000) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of about ``sample_documents`` documents per language.

    Sampling is hash-based, and languages with fewer documents are used in full. Rows whose
    ``lang`` is null or ``und``, or whose text has no letters, do not contribute. Duplicate rows
    are counted separately. If no rows are usable, the model has no languages.
    """
    sample_key = F.pmod(F.xxhash64(*row_key()), F.lit(2**40)) / 2**40
    labelled = docs.select(
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
        sample_key.alias("draw"),
    ).filter(F.col("lang") != UNDETERMINED)
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ConfigurationError(
            f"The lang column has over {MAX_LANGUAGES} different values."
        )

    counts = np.zeros((len(doc_counts), _SLOTS + N_SCRIPTS), np.float32)
    if doc_counts:
        label = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast(
            "int"
        )
        sample_fractions = F.lit(
            [sample_documents / count for count in doc_counts.values()]
        )
        totals = (
            labelled.filter(F.col("draw") < F.get(sample_fractions, label))
            .select(label.alias("label"), "text")
            .mapInArrow(
                partial(_count_ngrams, character_tables()),
                "label int, slot int, n double",
            )
            .groupBy("label", "slot")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts[totals["label"].to_numpy(), totals["slot"].to_numpy()] = totals[
            "n"
        ].to_numpy()

    has_data = counts.any(axis=1)
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[has_data], [_SLOTS])
    )
    weights = np.log((1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _SLOTS)
    languages = [
        language for language, is_trained in zip(doc_counts, has_data) if is_trained
    ]
    return LanguageModel(languages, weights, script_freqs >= _MIN_SCRIPT_SHARE)


def identify(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict the primary language of each document from its text alone.

    Returns one row per input row: ``doc_id``, ``lang_pred`` (the language whose spans have the most
    letters, with ties going to the first by name), ``score`` (its fraction of all letters times the
    model's confidence) and ``spans`` (half-open character offsets, each with its language).

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Words in an unsupported script lower the score. Long texts are not truncated.
    Null ids and duplicate rows are preserved. Other columns are ignored, and empty input produces
    empty output.
    """
    predictions = docs.select(
        "doc_id", _predict_language(model, switch_penalty).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Keep rows whose :func:`identify` score exceeds ``min_score``, preserving all columns.

    A model with no languages cannot score text, so it only drops texts that have no letters.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return docs.filter(_predict_language(model, switch_penalty)["score"] > min_score)


def _predict_language(model: LanguageModel, penalty: float) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
    tables = character_tables()
    max_bytes = _SCORING_CELLS // max(len(model.languages), 4)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        slices = arrays.slice_by_bytes(texts, max_bytes)
        return pa.concat_arrays(
            [_classify_texts(texts[rows], tables, model, penalty) for rows in slices]
        )

    return predict_language_udf(text_or_empty())


class _WordBatch:
    """A tokenized batch of texts. Each distinct word is decoded and split into n-grams only once.

    ``spelling`` (the vocabulary index), ``text``, ``starts`` and ``stops`` have one entry per word
    occurrence; ``letters`` and ``script`` have one per distinct word. ``slots`` holds the hashed
    n-grams ending at each character of the vocabulary, whose words start at offsets ``firsts``.
    """

    def __init__(self, texts: pa.Array, tables: LookupTables) -> None:
        self._data, self._offsets = data, offsets = arrays.flatten_texts(texts)
        in_word = (data >= 0x80) | ((data | 0x20) - ord("a") < 26)
        starts, stops = arrays.find_true_runs(in_word, offsets)
        tokens = arrays.unflatten_texts(
            data[in_word], arrays.lengths_to_offsets(stops - starts)
        )
        tokens = tokens.dictionary_encode()

        vocab_bytes, vocab_offsets = arrays.flatten_texts(tokens.dictionary)
        vocab_text = (
            np.insert(vocab_bytes, vocab_offsets[1:], ord(" "))
            .tobytes()
            .decode(errors="replace")
        )
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4")
        self.firsts = np.append(0, np.flatnonzero(code_points == ord(" ")) + 1)[:-1]
        casefolded, scripts = (table.take(code_points) for table in tables)
        self.letters = np.add.reduceat(scripts > 0, self.firsts, dtype=np.int32)
        self.script = np.maximum.reduceat(scripts, self.firsts)
        self.slots = _ngram_slots(casefolded)

        vocab_ids = tokens.indices.to_numpy()
        has_letters = self.letters[vocab_ids] > 0
        self.spelling, self.starts, self.stops = (
            arr[has_letters] for arr in (vocab_ids, starts, stops)
        )
        self.per_text = np.diff(np.searchsorted(self.starts, offsets))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)

    def characters(
        self, text_ids: np.ndarray, *byte_offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Convert byte offsets to character offsets relative to the start of each text."""
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_starts, *char_offsets = (
            pos - np.searchsorted(continuations, pos)
            for pos in (self._offsets[text_ids], *byte_offsets)
        )
        return [offset - text_starts for offset in char_offsets]


def _ngram_slots(casefolded: np.ndarray) -> list[np.ndarray]:
    """Hash the n-grams ending at each character to slots. N-grams never span multiple words."""
    slots = []
    hashes = np.ones_like(casefolded)
    shifted = casefolded
    for size in range(1, _MAX_NGRAM_SIZE + 1):
        hashes = (hashes + shifted) * np.uint32(0x9E3779B1)
        slots.append((hashes >> 32 - _SLOT_BITS).astype(np.intp))
        shifted = np.roll(casefolded, size) * ((shifted != 0) | (size == 1))
    return slots


def _count_ngrams(
    tables: LookupTables, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each language's n-grams and words per script. Script slots follow the n-gram slots."""
    for batch in arrays.chunks(batches, "text", _TRAINING_CHUNK_BYTES):
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            words = _WordBatch(batch["text"].filter(labels == label), tables)
            word_counts = np.bincount(words.spelling, minlength=len(words.firsts))
            char_weights = np.repeat(
                word_counts, np.diff(words.firsts, append=len(words.slots[0]))
            )
            ngram_counts = sum(
                np.bincount(slots, char_weights, _SLOTS) for slots in words.slots
            )
            counts = np.append(
                ngram_counts, np.bincount(words.script, word_counts, N_SCRIPTS)
            ).astype(float)
            used_slots = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "label": np.full_like(used_slots, label),
                    "slot": used_slots,
                    "n": counts[used_slots],
                }
            )


def _score_spellings(words: _WordBatch, model: LanguageModel) -> np.ndarray:
    """Return log likelihoods per language and distinct word, relative to the best candidate."""
    scores = np.stack(
        [
            np.add.reduceat(
                sum(weights.take(slots) for slots in words.slots), words.firsts
            )
            for weights in model.weights
        ]
    )
    is_candidate = model.uses_script.take(words.script, axis=1)
    best_scores = scores.max(
        axis=0, where=is_candidate, initial=np.finfo(np.float32).min / 2
    )
    relative_scores = np.maximum(
        (scores - best_scores) / _MAX_NGRAM_SIZE, _MIN_WORD_SCORE
    )
    return np.where(
        is_candidate, relative_scores, np.float32(_EXCLUDED_SCORE)
    ) * is_candidate.any(axis=0)


def _classify_texts(
    texts: pa.Array, tables: LookupTables, model: LanguageModel, penalty: float
) -> pa.Array:
    words = _WordBatch(texts, tables)
    scores = _score_spellings(words, model).take(words.spelling, axis=1)
    labels = viterbi_decode(scores, words.per_text, penalty)

    shape = len(texts), len(model.languages)
    supported_letters = words.letters * model.uses_script.any(axis=0)[words.script]
    group_ids = words.text * shape[1] + labels
    letter_counts = np.bincount(
        group_ids, supported_letters[words.spelling], shape[0] * shape[1]
    ).reshape(shape)
    primary_labels = letter_counts.argmax(axis=1)
    total_letters = np.bincount(words.text, words.letters[words.spelling], len(texts))
    is_primary = labels == primary_labels[words.text]
    log_likelihoods = np.stack(
        [np.bincount(words.text, row * is_primary, len(texts)) for row in scores]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidence = likelihoods[primary_labels, np.arange(len(texts))] / likelihoods.sum(
        axis=0
    )

    languages = pa.array([*model.languages, UNDETERMINED])
    fields = {
        "lang": languages.take(
            np.where(words.per_text > 0, primary_labels, len(model.languages))
        ),
        "score": pa.array(
            confidence * letter_counts.max(axis=1) / np.maximum(total_letters, 1)
        ),
        "spans": _build_spans(words, group_ids, languages, labels),
    }
    return pa.StructArray.from_arrays(fields.values(), fields.keys())


def _build_spans(
    words: _WordBatch, group_ids: np.ndarray, languages: pa.Array, labels: np.ndarray
) -> pa.Array:
    """Build each text's spans by merging consecutive words in the same (text, label) group."""
    first_words = arrays.run_starts(group_ids)
    last_words = np.append(first_words, len(group_ids))[1:] - 1
    text_ids = words.text[first_words]
    bounds = words.characters(
        text_ids, words.starts[first_words], words.stops[last_words]
    )
    spans = pa.StructArray.from_arrays(
        [*bounds, languages.take(labels[first_words])], ["start", "stop", "lang"]
    )
    offsets = np.searchsorted(text_ids, np.arange(len(words.per_text) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
