"""Sliding-window template matching for licence notices embedded in longer passages."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TemplateWindows:
    """Sliding-window matcher holding each term's IDF and each template's word count and normalized TF-IDF vector."""

    idf: Mapping[str, float]
    unseen_idf: float
    lengths: Mapping[int, int]
    vectors: Mapping[int, Mapping[str, float]]

    @classmethod
    def from_postings(
        cls, postings_df: DataFrame, unseen_idf: float
    ) -> TemplateWindows:
        """Build a matcher by collecting the postings to the driver. Their size depends only on the templates."""
        idf, lengths, vectors = {}, {}, {}
        for posting in postings_df.toArrow().to_pylist():
            idf[posting["term"]] = posting["idf"]
            lengths[posting["template"]] = posting["n_words"]
            vectors.setdefault(posting["template"], {})[posting["term"]] = posting[
                "weight"
            ]
        return cls(idf, unseen_idf, lengths, vectors)

    def best_cosine(self, words: Sequence[str], template_id: int) -> float:
        """Return the highest cosine similarity between the template and any window of the same word count.

        Runs in a single pass. Returns 0 if ``words`` is shorter than the template.
        """
        window_size, template_vector = (
            self.lengths[template_id],
            self.vectors[template_id],
        )
        bigrams = [f"{first} {second}" for first, second in pairwise(words)]
        counts, weights = Counter(), {}
        dot_product = squared_norm = max_similarity = 0.0

        def update_term(term: str, delta: int) -> None:
            nonlocal dot_product, squared_norm
            counts[term] = count = counts[term] + delta
            old_weight = weights.get(term, 0.0)
            weights[term] = new_weight = (
                (1 + math.log(count)) * self.idf.get(term, self.unseen_idf)
                if count
                else 0.0
            )
            dot_product += (new_weight - old_weight) * template_vector.get(term, 0.0)
            squared_norm += new_weight * new_weight - old_weight * old_weight

        for end, word in enumerate(words):
            update_term(word, 1)
            if end:
                update_term(bigrams[end - 1], 1)
            if end >= window_size:
                update_term(words[end - window_size], -1)
                update_term(bigrams[end - window_size], -1)
            if end >= window_size - 1:
                max_similarity = max(
                    max_similarity, dot_product / math.sqrt(squared_norm)
                )
        return round(max_similarity, 9)
