"""Tests for deobfuscation and toxicity scoring. The insults, obfuscations and surrounding text are synthetic."""

from __future__ import annotations

import random
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import deobfuscation
from kerbside.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    edge_case_docs,
    random_words,
)
from tests.support import make_df, to_tuples

LABEL_SCHEMA = "doc_id long, toxic int, text string"
INSULTS = ["nitwit", "buffoon", "imbecile", "spineless"]
OBFUSCATED_INSULTS = {
    "n1tw1t": "nitwit",
    "BUFF00N!": "buffoon!",
    "!mb3c!l3": "imbecile",
    "1mbec11e": "imbecile",
    "$pinele$$": "spineless",
    "n*tw*t": "nitwit",
    "n i t w i t": "nitwit",
    "b.u.f.f.o.o.n": "buffoon",
    "n-1-7-w-1-7": "nitwit",
    "b*u*f*f*o*o*n": "buffoon",
    "imbe-cile": "imbecile",
    "nitwwit": "nitwit",
    "niiiitwiiit": "nitwit",
    "bufffffooooon": "buffoon",
    "sp1n333lessss": "spineless",
}


@pytest.fixture(scope="module")
def corpus():
    """Build a labelled corpus with an insult in every fifth document, plus 40 toxic near-duplicates of one text."""
    rng = random.Random(1)
    texts = [
        random_words(rng, 60)
        + ([rng.choice(INSULTS)] if n % 5 == 0 else [])
        + random_words(rng, 20)
        for n in range(600)
    ]
    texts += [
        [*apply_random_edits(rng, ["timetable", *texts[1]], 1), *INSULTS]
        for _ in range(40)
    ]
    return [
        (n, " ".join(words), int(any(word in INSULTS for word in words)))
        for n, words in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, toxic) for doc_id, _, toxic in corpus if doc_id % 3]
    edge_case_labels = [
        (None, 1),
        (1, None),
        labels[0],
        (9000, 0),
        (9001, 0),
        (9020, 0),
        (123_456, 1),
    ]
    docs_df = make_documents_df(
        spark, [*(doc[:2] for doc in corpus), *edge_case_docs()]
    )
    return fit_toxicity(
        docs_df, make_df(spark, LABEL_SCHEMA, labels + edge_case_labels)
    )


def score_documents(spark, model, docs) -> dict:
    return dict(
        to_tuples(with_toxicity(make_documents_df(spark, docs), model), "text", "score")
    )


def test_restores_obfuscated_words_and_preserves_other_text(spark, model):
    benign_texts = [None, "", "Bade, 42 FIGO!\n3.14", "ré 🚌 $5"]
    docs_df = make_documents_df(
        spark,
        enumerate(
            [*(f"Kula {text}, bade" for text in OBFUSCATED_INSULTS), *benign_texts]
        ),
    )
    restored_df = docs_df.select(
        "doc_id",
        deobfuscation.deobfuscate_text(docs_df, model.characters).alias("restored"),
    )
    expected = [
        *(f"Kula {word}, bade" for word in OBFUSCATED_INSULTS.values()),
        "",
        *benign_texts[1:],
    ]
    assert [text for _, text in sorted(to_tuples(restored_df))] == expected


def test_rejoins_split_words_without_merging_intact_words(spark, model):
    # The split spellings are synthetic.
    split_spellings = dict.fromkeys(
        [
            "nit wit",
            "n it wit",
            "ni tw it",
            "nit--wit",
            "nitw.1t",
            "n1t w1t",
            "nit - wit",
        ],
        "nitwit",
    )
    split_spellings |= {
        "im be ci le": "imbecile",
        "buf foon spine less": "buffoon spineless",
    }
    intact_text = " ".join(
        word
        for pair in zip(
            random_words(random.Random(5), 400), [*INSULTS, "la", "ni"] * 70
        )
        for word in pair
    )
    texts = [
        *(f"Kula {text} bade" for text in split_spellings),
        intact_text,
        "nit",
        "wit",
    ]
    docs_df = make_documents_df(spark, enumerate(texts), n_partitions=1)
    restored = sorted(
        to_tuples(
            docs_df.select(
                "doc_id", deobfuscation.deobfuscate_text(docs_df, model.characters)
            )
        )
    )
    assert [text for _, text in restored] == [
        *(f"Kula {word} bade" for word in split_spellings.values()),
        *texts[-3:],
    ]
    assert (
        min(score_documents(spark, model, enumerate(split_spellings)).values()) >= 0.7
    )


def test_viterbi_finds_minimum_cost_path(corpus):
    batch = pa.record_batch(
        {"text": pa.array([text.encode() for _, text, _ in corpus])}
    )
    (ngram_batch,), counts = deobfuscation._count_ngrams(iter([batch])), np.zeros(
        1 << 22, np.float32
    )
    counts[ngram_batch["cell"]] = ngram_batch["n"]
    decoder = deobfuscation.ViterbiDecoder(counts)
    rng = random.Random(2)
    for _ in range(60):
        span = bytes(rng.choices(b"nitw11*$ ooo", k=6))
        costs = {}
        for path in product(
            *(
                deobfuscation._candidate_decodings(code, len(list(run)))
                for code, run in groupby(span)
            )
        ):
            text = b"".join(decoding for decoding, _ in path)
            cost = (
                sum(cost for _, cost in path) + decoder._advance(b" ", text + b" ")[1]
            )
            costs[text] = min(cost, costs.get(text, np.inf))
        assert costs[decoder.decode(span)] == pytest.approx(min(costs.values()))


def test_classifies_held_out_documents_correctly(spark, corpus, model):
    held_out = [doc for doc in corpus if doc[0] % 3 == 0]
    scores = score_documents(spark, model, [doc[:2] for doc in held_out])
    assert [int(scores[text] >= 0.7) for _, text, _ in held_out] == [
        toxic for _, _, toxic in held_out
    ]


def test_detects_insults_when_obfuscated_or_at_end_of_long_text(spark, model):
    long_text = " ".join(random_words(random.Random(3), 100_000))
    scores = score_documents(
        spark,
        model,
        enumerate([*OBFUSCATED_INSULTS, "“Nitwit”", f"{long_text} buffoon"]),
    )
    assert min(scores.values()) >= 0.7


def test_edge_case_rows_and_benign_words_from_toxic_duplicates_score_low(spark, model):
    docs = [*edge_case_docs(), (1, "timetable"), (2, "a1" * 20_000)]
    scores = to_tuples(with_toxicity(make_documents_df(spark, docs), model), "score")
    assert len(scores) == len(docs) and all(0 < score < 0.1 for (score,) in scores)


@pytest.fixture(scope="module")
def rant_scores(spark, corpus):
    """Train with 60 near-duplicates of a long toxic text, then score each insult and the text without its insult."""
    rng = random.Random(4)
    # Synthetic text with 7,000 benign stems, each occurring in more toxic documents than the insults absent from it.
    benign_words = ["".join(rng.choices("chjqxy", k=12)) for _ in range(2000)]
    assert (
        len(
            {
                word[:length]
                for word in benign_words
                for length in (3, 4, 5, 6, 7, 8, 12)
            }
        )
        > 7000
    )
    rows = [
        *corpus[:600],
        *(
            (
                1000 + n,
                " ".join([*apply_random_edits(rng, benign_words, 1), INSULTS[0]]),
                1,
            )
            for n in range(60)
        ),
    ]
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, toxic) for n, _, toxic in rows])
    fitted_model = fit_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]), labels_df
    )
    scores = score_documents(
        spark, fitted_model, enumerate([*INSULTS, " ".join(benign_words)])
    )
    return [scores[insult] for insult in INSULTS], scores[" ".join(benign_words)]


def test_duplicated_long_toxic_text_does_not_prevent_detecting_other_insults(
    rant_scores,
):
    assert min(rant_scores[0]) >= 0.7


@pytest.mark.xfail(
    strict=True,
    reason="with one short insult, so many copies add up to a gain for a harmless stem",
)
def test_duplicated_long_toxic_text_scores_below_threshold_without_its_insult(
    rant_scores,
):
    assert rant_scores[1] < 0.7


def test_model_fitted_on_empty_data_rejects_nothing(spark):
    empty_model = fit_toxicity(
        make_documents_df(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert score_documents(spark, empty_model, [(1, "n1twit")]) == {"n1twit": 0.5}
    assert score_documents(spark, empty_model, []) == {}
