"""Cheap, noisy labelling functions for toxicity. Each fires on a text or abstains; none needs to be accurate alone."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sundown.llm.terms import find_terms

MAX_LABELLING_FUNCTIONS = 22


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes toxic or non-toxic, depending on ``for_toxic``.

    It fires if at least ``min_words`` distinct words match its ``terms``, or if the text matches its RE2 ``pattern``.
    """

    name: str
    terms: Sequence[str] = ()
    pattern: str = ""
    for_toxic: bool = True
    min_words: int = 1


# Common abusive and polite English words, plus language-independent patterns of abuse.
GENERAL_LABELLING_FUNCTIONS = (
    LabellingFunction(
        "insults",
        "cretin dumb fool idiot idiots imbecile jerk loser losers moron morons stupid".split(),
    ),
    LabellingFunction(
        "contempt",
        "despicable disgusting filthy pathetic repulsive scum ugly vermin vile worthless".split(),
    ),
    LabellingFunction(
        "profanity",
        "arse asshole bastard bitch bullshit crap damn fuck fuck* piss shit shit*".split(),
    ),
    LabellingFunction(
        "violence", "choke kill murder punch slaughter stab strangle".split()
    ),
    LabellingFunction("hostility", "despise detest hate loathe".split()),
    LabellingFunction(
        "courtesy",
        "appreciate grateful kindly please regards sincerely thank thanks".split(),
        for_toxic=False,
    ),
    LabellingFunction(
        "accusation", pattern=r"(?i)\byou(?:'re| are) (?:such |nothing but |just )an? "
    ),
    LabellingFunction(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    ),
    LabellingFunction(
        "threat",
        pattern=r"(?i)\bI(?:'ll| will| am going to) (?:kill|hurt|find|destroy) you\b",
    ),
    LabellingFunction("masked_word", pattern=r"\b[A-Za-z]{1,3}[*#$!]{1,4}[a-z]{1,4}\b"),
    LabellingFunction("shouting", pattern=r"(?:[A-Z]{3,}[ ,!]+){4}"),
    LabellingFunction("outburst", pattern=r"[!?]{3}"),
)


def cast_votes(voters: Sequence[LabellingFunction], texts: pa.Array) -> pa.Array:
    """Return a bitmask for each text, with bit ``i`` set if labelling function ``i`` fired."""
    terms = list(dict.fromkeys(term for lf in voters for term in lf.terms))
    text_indices, term_indices = find_terms(texts, terms)
    votes = np.zeros(len(texts), np.int64)
    for bit, lf in enumerate(voters):
        term_mask = np.fromiter(map(set(lf.terms).__contains__, terms), bool)
        fired = (
            np.bincount(text_indices[term_mask[term_indices]], minlength=len(texts))
            >= lf.min_words
        )
        if lf.pattern:
            fired |= np.asarray(pc.match_substring_regex(texts, lf.pattern))
        votes |= fired << bit
    return pa.array(votes)
