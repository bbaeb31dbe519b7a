"""Toxicity scoring for deobfuscated text.

The classifier is a noisy-OR, so an insult is not diluted by a long text: each *cue* independently makes a text toxic
with some probability. A cue fires when a *stem* (a word or word prefix) occurs anywhere in the text. For stems that
also have benign uses, it fires only when the stem is *prominent*: it occurs in several forms and at high frequency.
Cues and their probabilities are learned entirely from labelled documents; there is no built-in word list.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    log,
    when,
    xxhash64,
)

from kerbside.llm.batches import (
    Batches,
    apply_batch_udf,
    map_batches,
    sizes_to_offsets,
    run_bounds,
    slice_batches,
    encode_utf8,
)
from kerbside.llm.deobfuscation import CharacterModel, deobfuscate_text
from kerbside.llm.words import NO_PUNCTUATION_TABLE, TokenizedTexts, span_hashes
from kerbside.sources.scratch import workspace

PREFIX_BYTES = range(3, 9)
PROMINENT_SHARE = 1 / 200

# During cue selection, a toxic example's weight is multiplied by this factor for each cue it already matches.
_EXPLAINED_THRESHOLD = 0.35

_SLICE_BYTES = 1 << 20
_UNICODE_PUNCTUATION = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR classifier with sorted `cues` and their probabilities in `chances`.

    `leak` is the probability that a text with no cues is toxic. Each cue is a stem hash, with the lowest bit set if
    the stem must be prominent.
    """

    characters: CharacterModel
    cues: np.ndarray
    chances: np.ndarray
    leak: float

    def score(self, batch: pa.RecordBatch) -> pa.Array:
        text_idx, cue_idx = _match_cues(
            self.characters.restore(batch["text"]), self.cues
        )
        log_prob_clean = np.bincount(
            text_idx, np.log1p(-self.chances)[cue_idx], len(batch)
        )
        return pa.array(1 - (1 - self.leak) * np.exp(log_prob_clean))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    features_per_pass: int = 4096,
) -> ToxicityModel:
    """Fit a character model on all `docs`, and learn cues from up to `max_examples` labelled documents.

    Examples are sampled by a hash of `doc_id`, and features come only from their text. Labels with a NULL `doc_id` or
    `toxic` are ignored. Identical texts are deduplicated into one example, which is toxic if any of its labels is.
    Unless both classes are present, no cues are learned and every text scores the smoothed base rate.

    Each pass ranks all features by their marginal gain over the current cues and selects from the top
    `features_per_pass`. This only limits memory use: passes continue until no remaining feature qualifies.
    """
    char_model = CharacterModel(docs)
    by_doc = (
        labels.select("doc_id", col("toxic").cast("int")).dropna().groupBy("doc_id")
    )
    sample = (
        by_doc.agg(F.max(col("toxic") != 0).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    distinct = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))

    with workspace(docs.sparkSession) as materialize:
        examples = materialize(
            distinct.select(
                "toxic",
                deobfuscate_text(distinct, char_model).cast("binary").alias("text"),
            )
        )
        n_examples, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
        counts = materialize(
            map_batches(examples, _count_features, "feature long, n long, n_toxic long")
            .groupBy("feature")
            .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
            .filter("n > 1")
        )
        # Correct for multiple comparisons within each feature type: some features correlate with toxicity by chance.
        n_by_type = counts.agg(
            *(count_if(col("feature").bitwiseAND(1) == type_bit) for type_bit in (0, 1))
        ).first()
        min_evidence = np.log1p(n_by_type)
        base_rate = (n_toxic + 0.5) / (n_examples + 1)
        toxic_features = counts.filter(
            (col("n_toxic") + 0.5) / (col("n") + 1) > max(base_rate, 0.5)
        )

        cues, n_unexplained = np.empty(0, np.int64), n_toxic
        while n_toxic:
            surprisals = np.log(n_examples / np.array([n_toxic, max(n_unexplained, 1)]))
            ranked = _rank_candidate_features(
                examples, toxic_features, cues, surprisals, min_evidence
            )
            top_features = ranked.limit(features_per_pass).toArrow()
            if not pc.any(top_features["significant"]).as_py():
                break
            candidates = np.union1d(cues, top_features["feature"].to_numpy())
            text_idx, feature_idx, is_toxic = _collect_cue_occurrences(
                examples, candidates
            )
            # Gains only decrease, so no significant feature dropped by the limit can exceed the last candidate's gain.
            is_truncated = (
                len(top_features) == features_per_pass
                and top_features["significant"][-1].as_py()
            )
            min_gain = (
                top_features["gain"][-1].as_py()
                if is_truncated
                else _EXPLAINED_THRESHOLD
            )
            preselected = np.isin(candidates, cues)
            selected = _select_cues(
                text_idx,
                feature_idx,
                is_toxic,
                min_evidence[candidates & 1],
                preselected,
                min_gain,
            )
            if selected.sum() == len(cues):
                break
            cues, n_unexplained = (
                candidates[selected],
                n_toxic - is_toxic[np.unique(text_idx[selected[feature_idx]])].sum(),
            )
        text_idx, feature_idx, is_toxic = _collect_cue_occurrences(examples, cues)

    return ToxicityModel(
        char_model, cues, *_fit_noisy_or(text_idx, feature_idx, is_toxic, len(cues))
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace a column with the probability that the full `text` is toxic. Requires no shuffle.

    Each score depends only on the row's text. An empty or NULL text has no cues and scores the model's `leak`.
    """
    return docs.withColumn(
        output_col,
        apply_batch_udf(
            docs.sparkSession, model.score, "double", text=encode_utf8("text")
        ),
    )


def _extract_features(
    texts: list[bytes], among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature hash) pairs, optionally restricted to the stems in `among`."""
    words = TokenizedTexts(
        pa.array(map(_normalize_text, texts), pa.binary()), NO_PUNCTUATION_TABLE
    )
    form_ids, representatives = words.numbered()
    starts = words.starts[representatives]
    sizes = words.ends[representatives] - words.starts[representatives]
    # Whole words are hashed with their trailing space. Prefixes must be strictly shorter than the word.
    lengths = [sizes + 1, *(np.minimum(sizes, length) for length in PREFIX_BYTES)]
    stems = (
        np.column_stack(
            [span_hashes(words.data, starts, length) for length in lengths]
        ).view(np.int64)
        & -2
    )
    stem_mask = np.column_stack([length != sizes for length in lengths])
    if among is not None:
        stem_mask &= np.asarray(pc.is_in(stems.ravel(), pa.array(among))).reshape(
            stems.shape
        )

    word_idx = np.flatnonzero(stem_mask.any(axis=1)[form_ids])
    text_idx = np.searchsorted(words.bounds, word_idx, side="right") - 1
    text_form_pairs, pair_counts = np.unique(
        (text_idx << 32) | form_ids[word_idx], return_counts=True
    )
    pair_idx, stem_idx = np.nonzero(stem_mask[text_form_pairs & 0xFFFFFFFF])
    text_idx = text_form_pairs[pair_idx] >> 32
    stems = stems[text_form_pairs[pair_idx] & 0xFFFFFFFF, stem_idx]

    # Hashes are widely spaced, so a single sort on the sum groups entries by (stem, text).
    order = np.argsort(stems + text_idx)
    bounds = run_bounds(stems[order], text_idx[order])
    text_idx = text_idx[order[bounds[:-1]]]
    stems = stems[order[bounds[:-1]]]
    n_occurrences = np.diff(sizes_to_offsets(pair_counts[pair_idx[order]])[bounds])
    is_prominent = (np.diff(bounds) > 1) & (
        n_occurrences >= PROMINENT_SHARE * words.counts[text_idx]
    )
    return np.append(text_idx, text_idx[is_prominent]), np.append(
        stems, stems[is_prominent] | 1
    )


def _match_cues(texts: list[bytes], cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, cue index) pairs for all matches. `cues` must be sorted."""
    text_idx, features = _extract_features(texts, among=cues & -2)
    is_cue = np.isin(features, cues)
    return text_idx[is_cue], np.searchsorted(cues, features[is_cue])


def _normalize_text(text: bytes) -> bytes:
    return (
        text
        if text.isascii()
        else _UNICODE_PUNCTUATION.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()
    )


def _count_features(batches: Batches) -> Batches:
    for batch in slice_batches(batches, n_bytes=_SLICE_BYTES):
        text_idx, features = _extract_features(batch["text"].to_pylist())
        hashes, counts = np.unique(features, return_counts=True)
        toxic_features = features[
            batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        ]
        n_toxic = np.bincount(
            np.searchsorted(hashes, toxic_features), minlength=len(hashes)
        )
        yield pa.record_batch({"feature": hashes, "n": counts, "n_toxic": n_toxic})


def _example_weights(n_cues: np.ndarray) -> np.ndarray:
    """Weight toxic examples by matched cue count, rounding to binary fractions so that sums are order-independent."""
    return np.ceil(_EXPLAINED_THRESHOLD**n_cues * 2**30) / 2**30


def _count_unexplained(batches: Batches, cues: np.ndarray) -> Batches:
    """For each non-cue feature, yield the total weight of the texts containing it and how many match no cue."""
    for batch in slice_batches(batches, n_bytes=_SLICE_BYTES):
        text_idx, features = _extract_features(batch["text"].to_pylist())
        is_cue = np.isin(features, cues)
        n_cues = np.bincount(text_idx[is_cue], minlength=len(batch))
        text_idx, (hashes, feature_idx) = text_idx[~is_cue], np.unique(
            features[~is_cue], return_inverse=True
        )
        weight = np.bincount(feature_idx, _example_weights(n_cues)[text_idx]).astype(
            np.float64
        )
        n_unexplained = np.bincount(
            feature_idx[n_cues[text_idx] == 0], minlength=len(hashes)
        )
        yield pa.record_batch(
            {"feature": hashes, "weight": weight, "n_unexplained": n_unexplained}
        )


def _rank_candidate_features(
    examples: DataFrame,
    counts: DataFrame,
    cues: np.ndarray,
    surprisals: np.ndarray,
    min_evidence: np.ndarray,
) -> DataFrame:
    """Rank candidate additions to `cues` by significance, then gain, using the same criteria as `_select_cues`.

    `surprisals` holds the surprisal of a toxic text that matches a cue, followed by that of one matching none.
    """
    schema = "feature long, weight double, n_unexplained long"
    residuals = (
        map_batches(examples.filter("toxic"), _count_unexplained, schema, cues=cues)
        .groupBy("feature")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum("n_unexplained").alias("n_unexplained"),
        )
    )
    n = col("n")
    n_toxic = col("n_toxic")
    n_unexplained = col("n_unexplained")
    rate, (explained, unexplained), (min_presence, min_prominence) = (
        n_toxic / n,
        surprisals.tolist(),
        min_evidence.tolist(),
    )
    log_likelihood = n_toxic * log(rate + 1e-12) + (n - n_toxic) * log(1 - rate + 1e-12)
    evidence = (
        log_likelihood
        + (n_toxic - n_unexplained) * explained
        + n_unexplained * unexplained
    )
    significant = evidence >= when(
        col("feature").bitwiseAND(1) == 1, min_prominence
    ).otherwise(min_presence)
    gain = col("weight") * rate - (n - n_toxic) * (1 - rate)
    scored = counts.join(residuals, "feature").select(
        "feature", significant.alias("significant"), gain.alias("gain")
    )
    return scored.filter(col("gain") >= _EXPLAINED_THRESHOLD).orderBy(
        desc("significant"), desc("gain"), "feature"
    )


def _collect_cue_occurrences(
    examples: DataFrame, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the (example index, cue index) matches and the labels to the driver. `cues` must be sorted."""
    table = map_batches(
        examples, _encode_cue_presence, "toxic boolean, bits binary", cues=cues
    ).toArrow()
    # Sort so that floating-point rounding during fitting does not depend on partitioning.
    table = table.sort_by([("toxic", "ascending"), ("bits", "ascending")])
    bitmaps = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(
        len(table), -(-len(cues) // 8)
    )
    row_idx, byte_idx = np.nonzero(bitmaps)
    entry_idx, bit_idx = np.nonzero(
        np.unpackbits(bitmaps[row_idx, byte_idx, None], axis=1)
    )
    return (
        row_idx[entry_idx],
        8 * byte_idx[entry_idx] + bit_idx,
        table["toxic"].to_numpy(),
    )


def _encode_cue_presence(batches: Batches, cues: np.ndarray) -> Batches:
    """Yield each example's label and a bitmap of the cues it matches."""
    for batch in slice_batches(batches, n_bytes=_SLICE_BYTES):
        is_present = np.zeros((len(batch), len(cues)), bool)
        is_present[_match_cues(batch["text"].to_pylist(), cues)] = True
        bitmaps = pa.array(
            [row.tobytes() for row in np.packbits(is_present, axis=1)], pa.binary()
        )
        yield pa.record_batch({"toxic": batch["toxic"], "bits": bitmaps})


def _select_cues(
    text_idx: np.ndarray,
    feature_idx: np.ndarray,
    is_toxic: np.ndarray,
    min_evidence: np.ndarray,
    preselected: np.ndarray,
    min_gain: float,
) -> np.ndarray:
    """Return the `preselected` mask, greedily extended with the significant features of highest marginal gain.

    This avoids selecting benign words from a toxic text that has many near duplicates.
    """
    n_features = len(min_evidence)
    n_total = np.bincount(feature_idx, minlength=n_features)
    text_idx, feature_idx = (
        text_idx[is_toxic[text_idx]],
        feature_idx[is_toxic[text_idx]],
    )
    n_toxic = np.bincount(feature_idx, minlength=n_features)
    rate = n_toxic / np.maximum(n_total, 1)
    log_likelihood = n_toxic * np.log(rate + 1e-12) + (n_total - n_toxic) * np.log(
        1 - rate + 1e-12
    )

    selected = preselected.copy()
    n_cues = np.bincount(text_idx[preselected[feature_idx]], minlength=len(is_toxic))
    while not selected.all():
        weights = is_toxic * _example_weights(n_cues)
        # Toxic texts with no matching cue are rarer than toxic texts overall, so their surprisal is higher.
        is_unexplained = weights == 1
        surprisal = -np.log(
            np.where(is_unexplained, is_unexplained.mean(), is_toxic.mean())
        )
        significant = (
            log_likelihood + np.bincount(feature_idx, surprisal[text_idx], n_features)
            >= min_evidence
        )
        gain = np.bincount(feature_idx, weights[text_idx], n_features) * rate - (
            n_total - n_toxic
        ) * (1 - rate)
        best_idx = np.argmax(np.where(significant & ~selected, gain, -np.inf))
        if not significant[best_idx] or selected[best_idx] or gain[best_idx] < min_gain:
            break
        selected[best_idx] = True
        n_cues[text_idx[feature_idx == best_idx]] += 1
    return selected


def _fit_noisy_or(
    text_idx: np.ndarray, cues: np.ndarray, is_toxic: np.ndarray, n_cues: int
) -> tuple[np.ndarray, float]:
    """Estimate the noisy-OR cue and leak probabilities by expectation maximisation."""
    n_texts = np.bincount(cues, minlength=n_cues)
    cue_probs, leak = np.full(n_cues, 0.9), 0.01
    for _ in range(30):
        predicted = 1 - (1 - leak) * np.exp(
            np.bincount(text_idx, np.log1p(-cue_probs)[cues], len(is_toxic))
        )
        posterior_scale = is_toxic / predicted
        cue_probs = (
            cue_probs * np.bincount(cues, posterior_scale[text_idx], n_cues) + 0.25
        ) / (n_texts + 0.5)
        leak = (leak * posterior_scale.sum() + 0.25) / (len(is_toxic) + 0.5)
    return cue_probs, float(leak)
