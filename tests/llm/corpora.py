"""Small synthetic corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_key found copy _place row node key size range rank start count n_words score length part piece".split()

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ré ßa ñu".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    edited = list(words)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"x{rng.randrange(10**9)}"
    return edited


def edge_case_docs(first_id: int = 9000) -> list[Doc]:
    """Return documents with NULLs, blanks, duplicate rows and ids, unusual characters and two very long texts."""
    rng = random.Random(first_id)
    shared_text = " ".join(random_words(rng, 70))
    long_doc_words = random_words(rng, 120_000)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "ONE",
        "a\u00a0b \u2003 🚌\x00 <|endoftext|>",
        "w" * 5000,
        " ".join(long_doc_words),
    ]
    texts.append("\n".join(long_doc_words[:-2000]))
    docs = list(enumerate(texts, first_id))
    duplicate_doc = (first_id + 20, shared_text)
    same_id_doc = (first_id + 20, " ".join(random_words(rng, 70)))
    return [
        *docs,
        duplicate_doc,
        duplicate_doc,
        same_id_doc,
        (first_id + 21, shared_text),
        (None, shared_text),
        (None, None),
        (-1 << 63, "first"),
    ]


def make_documents_df(
    spark: SparkSession, docs: Iterable[Doc], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = make_df(spark, "doc_id long, text string", docs).coalesce(n_partitions)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def split_words(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER) if lower else text or "")


def word_ngrams(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def expected_passage_dedup(docs: Sequence[Doc], window: int) -> list[tuple]:
    """Return each document's id, word count, removed word count and remaining text."""
    first_doc_by_ngram: dict[tuple, int] = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for words in word_ngrams(split_words(text), window):
            first_doc_by_ngram.setdefault(words, doc_id)
    results = []
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, window)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


def expected_near_duplicate_groups(docs: Sequence[Doc]) -> list[tuple]:
    """Group by all-pairs Jaccard similarity and return (id, shingle count, group's minimum id, is that minimum)."""
    tokenized_docs = [split_words(text, lower=True) for _, text in docs]
    shingle_sets = [
        set(word_ngrams(words, min(5, len(words)))) if words else set()
        for words in tokenized_docs
    ]
    groups = [{i} for i in range(len(docs))]
    for left, right in combinations(
        [i for i in range(len(docs)) if shingle_sets[i] and docs[i][0] is not None], 2
    ):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if (
            100 * n_shared
            >= 75 * (len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared)
            and right not in groups[left]
        ):
            for i in (merged := groups[left] | groups[right]):
                groups[i] = merged
    group_ids = [min(docs[i][0] for i in group) for group in groups]
    return [
        (doc_id, len(shingles), group_id, doc_id == group_id)
        for (doc_id, _), shingles, group_id in zip(docs, shingle_sets, group_ids)
    ]


def expected_benchmark_hits(
    docs: Sequence[Doc], items: Sequence[Doc], window: int = 10
) -> list[tuple]:
    """Return each document's id, word count, matched word positions and matched benchmark item ids."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = {}
    for item_id, text in items:
        if words := split_words(text, True, pattern):
            for ngram in word_ngrams(words, min(window, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).update(
                    [] if item_id is None else [str(item_id)]
                )
    results = []
    for doc_id, text in docs:
        words = split_words(text, True, pattern)
        hit_positions = set()
        hit_item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(word_ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    hit_item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (doc_id, len(words), sorted(hit_positions), sorted(hit_item_ids))
        )
    return results
