"""Cheap, noisy labeling functions for toxicity: word lists, regexes, and lexicons mined from a small labelled set."""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fillbook.llm.words import Words, mix64

# English words common in abusive text. None is conclusive on its own; the label model estimates each list's accuracy.
WORD_LISTS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers jerk scum scumbag clown fool freak creep",
    "contempt": "stupid dumb idiotic pathetic worthless useless disgusting ugly filthy vile trash garbage",
    "profanity": "fuck fucking fucker motherfucker shit bullshit asshole bitch bastard dickhead crap damn piss",
    "violence": "kill murder strangle stab lynch exterminate slaughter torture",
}
# RE2 patterns for phrases and writing styles common in abusive text.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are)? (?:(?:such|so|just|an?) )*(?:idiot|moron|loser|stupid|joke)",
    "hostile_order": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|go die|kill yourself|screw you)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy) you\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+(?:ck|k)|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole|id[1!]ot|m0r[o0]n|stup[1!]d)",
    "shouting": r"[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!",
}
# Prefix lengths used for stemming, so that inflections of a word share a term.
STEM_BYTES = (4, 5, 6)
_DENSE_WORDS = 200


def iter_term_hashes(words: Words) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (stem length, term hashes), first for full words (length 0) and then for each stem length."""
    yield 0, words.hashes()
    for length in STEM_BYTES:
        yield length, mix64(words.hashes(prefix=length) + np.uint64(length))


class Lexicon:
    """A vocabulary of hashed terms, indexed by term id."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms)

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and term id of every match."""
        index = pd.Index(self.terms)
        term_ids = np.array(
            [index.get_indexer(terms) for _, terms in iter_term_hashes(words)]
        )
        stem_indices, positions = np.nonzero(term_ids >= 0)
        return positions, term_ids[stem_indices, positions]


class LabelingFunctions:
    """Three labeling functions per lexicon (any hit, multiple hits, high hit density) and one per regex."""

    def __init__(self, mined: Mapping[str, np.ndarray]):
        lexicons = {
            name: Words.plain(pa.array([text])).hashes()
            for name, text in WORD_LISTS.items()
        } | dict(mined)
        lexicons["any_lexicon"] = np.concatenate(list(lexicons.values()))
        self.lexicon = Lexicon(lexicons["any_lexicon"])
        self._members = [
            np.isin(self.lexicon.terms, terms) for terms in lexicons.values()
        ]
        self.names = [
            f"{name}_{rule}" for name in lexicons for rule in ("once", "twice", "dense")
        ] + list(PATTERNS)

    def vote(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per labeling function."""
        positions, term_ids = self.lexicon.hits(words)
        votes = []
        for is_member in self._members:
            hit_counts = np.diff(
                np.searchsorted(np.unique(positions[is_member[term_ids]]), words.bounds)
            )
            votes += [
                hit_counts > 0,
                hit_counts > 1,
                hit_counts * _DENSE_WORDS > words.counts,
            ]
        for pattern in PATTERNS.values():
            votes.append(
                pc.match_substring_regex(texts, pattern)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
        return np.column_stack(votes)
