"""Cheap, noisy labeling functions for toxicity. Each fires or abstains; the label model estimates its accuracy."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countyworks.llm.terms import Vocabulary

# Limits the number of distinct vote combinations, which are collected to the driver to fit the label model.
MAX_LABELING_FUNCTIONS = 20

# Common abusive words, by theme and language.
SEED_LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons stupid imbecile dumbass dimwit halfwit cretin",
    "contempt": "loser losers pathetic worthless clown clowns lowlife jerk scumbag",
    "disgust": "disgusting scum trash filth vermin subhuman degenerate repulsive",
    "profanity": "fuck fucking fucker shit bullshit asshole bitch bastard",
    "french": "connard connasse salope crétin imbécile abruti ordure enculé",
    "german": "arschloch vollidiot trottel dummkopf abschaum wichser versager",
    "spanish": "idiota imbécil estúpido gilipollas cabrón pendejo escoria",
}

# RE2 patterns for hostile phrasing.
SEED_PATTERNS = {
    "attack": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|stupid|moron|loser|pathetic|worthless|ugly)",
    "threat": r"(?i)\b(?:kill yourself|go die|hope you die|i(?:'ll| will) (?:kill|hurt|beat) you)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|screw you|get lost|nobody likes you|i hate you)\b",
    "masked_abuse": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[1!]d[i1!][o0]t|st[u*]p[1!]d|m0r[o0]n)",
}


class LabelingFunctions:
    """A lexicon fires if the text contains any of its terms. A pattern fires if it matches anywhere in the text."""

    def __init__(
        self, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]
    ) -> None:
        self.names = [*lexicons, *patterns]
        if not 0 < len(self.names) <= MAX_LABELING_FUNCTIONS:
            raise ValueError(f"there must be from 1 to {MAX_LABELING_FUNCTIONS} voters")
        self._patterns = dict(enumerate(patterns.values(), len(lexicons)))
        self.terms = Vocabulary(
            np.concatenate([np.zeros(0, np.uint64), *lexicons.values()])
        )
        self._listed_by = np.zeros(len(self.terms), np.int64)
        for bit, terms in enumerate(lexicons.values()):
            self._listed_by[self.terms.find(terms)[1]] |= 1 << bit

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text, with one bit set for each labeling function that fires."""
        vote_masks = np.zeros(len(texts), np.int64)
        text_indices, term_indices = self.terms.in_texts(texts)
        np.bitwise_or.at(vote_masks, text_indices, self._listed_by[term_indices])
        combined_pattern = "|".join(
            f"(?:{pattern})" for pattern in self._patterns.values()
        )
        candidates = np.flatnonzero(pc.match_substring_regex(texts, combined_pattern))
        for bit, pattern in self._patterns.items():
            vote_masks[
                candidates[
                    np.asarray(
                        pc.match_substring_regex(texts.take(candidates), pattern)
                    )
                ]
            ] |= (1 << bit)
        return vote_masks

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one column per labeling function."""
        return np.column_stack(
            [(vote_masks >> bit & 1).astype(np.uint8) for bit in range(len(self.names))]
        )
