"""Cheap, noisy labelling functions that each flag some toxic texts and abstain on the rest."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from cartway.llm.batches import apply_text_udf
from cartway.llm.words import Lexicons, split_words

MAX_VOTERS = 20


@dataclass(frozen=True)
class Voter:
    """A labelling function defined by a lexicon of space-separated ``words`` or an RE2 ``pattern``.

    A lexicon voter fires when its words occur at least ``min_hits`` times and make up at least
    ``min_share`` of the text's words. ``trust`` is the prior probability that a text is toxic when
    only this voter fires.
    """

    name: str
    trust: float
    words: str = ""
    pattern: str = ""
    min_hits: int = 1
    min_share: float = 0.0


def dense(name: str, words: str) -> Voter:
    """Create a lexicon voter with hit count and density thresholds, to ignore isolated matches."""
    return Voter(name, 0.9, words, min_hits=2, min_share=0.005)


# Common English abusive terms, by category.
_STUPIDITY_WORDS = "brainless cretin dimwit dumb dumbass halfwit idiot idiotic idiots imbecile moron moronic morons stupid"
_CONTEMPT_WORDS = "buffoon clown clowns coward creep jerk loser losers lowlife pathetic useless weirdo worthless"
_DISGUST_WORDS = "disgusting filth filthy garbage parasite repulsive scum scumbag subhuman trash vermin vile"
_PROFANITY_WORDS = "asshole bastard bitch bullshit cunt dickhead fuck fucked fucker fucking prick shit slut wanker whore"
_ABUSE_WORDS = " ".join(
    [_STUPIDITY_WORDS, _CONTEMPT_WORDS, _DISGUST_WORDS, _PROFANITY_WORDS]
)
_ABUSE_PATTERN = _ABUSE_WORDS.replace(" ", "|")

VOTERS = (
    Voter("stupidity", 0.35, _STUPIDITY_WORDS),
    Voter("contempt", 0.25, _CONTEMPT_WORDS),
    Voter("disgust", 0.25, _DISGUST_WORDS),
    Voter("profanity", 0.45, _PROFANITY_WORDS),
    dense("dense_abuse", _ABUSE_WORDS),
    Voter("hatred", 0.1, "despise detest hate hateful hatred loathe", min_hits=2),
    Voter(
        "name_calling",
        0.9,
        pattern=rf"(?i)\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:{_ABUSE_PATTERN})\b",
    ),
    Voter(
        "threat",
        0.8,
        pattern=r"(?i)\b(?:i|we)(?:'ll| will|'m going to) (?:beat|hurt|kill|shoot|stab) you\b",
    ),
    Voter(
        "death_wish",
        0.8,
        pattern=r"(?i)\b(?:kill yourself|drop dead|go die|you should die|hope you die)\b",
    ),
    Voter(
        "dismissal",
        0.4,
        pattern=r"(?i)\b(?:shut up|go to hell|screw you|nobody likes you|stfu)\b",
    ),
    Voter(
        "masked_abuse",
        0.5,
        pattern=r"(?i)\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|id[*!1][o0]t)",
    ),
    Voter("shouting", 0.05, pattern=r"[A-Z]{3,} [A-Z]{3,}!{2,}"),
)


def votes(text: Column, voters: Sequence[Voter]) -> Column:
    """Return a bitmask column whose n-th bit is set if the n-th voter fires anywhere in the text."""
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"At most {MAX_VOTERS} voters keep the table of vote patterns small, not {len(voters)}"
        )
    patterns = {bit: voter.pattern for bit, voter in enumerate(voters) if voter.pattern}

    def make_vote_fn() -> Callable[[pa.Array], np.ndarray]:
        lexicons = Lexicons([voter.words for voter in voters])

        def compute_votes(texts: pa.Array) -> np.ndarray:
            words = split_words(texts)
            vote_masks = _pattern_votes(texts, patterns)
            for bit, text_indices in enumerate(lexicons.owners_of_hits(words)):
                required_hits = np.maximum(
                    voters[bit].min_hits, voters[bit].min_share * words.counts()
                )
                vote_masks[
                    np.bincount(text_indices, minlength=len(texts)) >= required_hits
                ] |= (1 << bit)
            return vote_masks

        return compute_votes

    return apply_text_udf(text, make_vote_fn, "long")


def _pattern_votes(texts: pa.Array, patterns: dict[int, str]) -> np.ndarray:
    """Return each text's vote bitmask for the regex voters.

    A combined regex prefilters the texts, so individual patterns run only on the few that match.
    """
    vote_masks = np.zeros(len(texts), np.int64)
    combined_pattern = "|".join(f"(?:{pattern})" for pattern in patterns.values())
    rows = np.flatnonzero(pc.match_substring_regex(texts, combined_pattern))
    for bit, pattern in patterns.items() if len(rows) else ():
        vote_masks[
            rows[np.flatnonzero(pc.match_substring_regex(texts.take(rows), pattern))]
        ] |= (1 << bit)
    return vote_masks
