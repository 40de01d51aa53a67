"""Dense feature extraction for toxicity scoring, vectorized over batches of texts.

Token-level features are computed once per distinct token in a batch and then aggregated per text.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Common English abusive terms. Other corpus-specific terms, in any language, are learned from the labels.
INSULTS = """
    bastard clown coward creep cretin degenerate disgusting dumb dumbass filth fool freak garbage idiot idiotic idiots
    imbecile jerk liar loser losers moron morons pathetic scum scumbag stupid trash ugly useless vermin worthless
""".split()
PROFANITY = "arse ass asshole bitch bullshit crap damn dick fuck fucked fucker fucking piss prick shit shitty".split()
THREATS = "choke destroy hate hurt kill murder punch shoot stab strangle".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u ur
    du dich dir dein deine euch
    tu toi ton vous votre
    tú te usted ustedes vosotros
""".split()
# Map leetspeak characters to the letters they replace, and strip separators.
LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi", "*._-")

FEATURES = (
    "log_words",
    "insult_density",
    "profanity_density",
    "threat_density",
    "learned_density",
    "strongest_learned",
    "abuse_density",
    "log_abuse_count",
    "second_person_density",
    "addressed_abuse_density",
    "second_person_closeness",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "disguised_abuse_density",
)
STRONG_WEIGHT = 0.75
NEARBY_WORDS = 5
STEM_LENGTHS = (4, 5, 6, 7)
_STRIP_CHARS = string.punctuation.replace("@", "").replace("$", "") + "¡¿«»“”„‘’…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*]+\pL|^[0-9@$]\pL{3}|(\pL[._-]){3}|" + "|".join(
    3 * char for char in string.ascii_lowercase
)


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems with weights in [0, 1]: one column per held-out fold, plus one fitted on all folds."""

    words: pa.Array
    weights: np.ndarray


class Tokens:
    """A whitespace-tokenized batch: token ``i`` is ``distinct[kind[i]]`` and belongs to text ``text[i]``."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        self.count = len(texts)
        self.lengths = pc.utf8_length(self.distinct).to_numpy()
        valid = (self.lengths > 0)[encoded.indices.to_numpy()]
        self.kind = encoded.indices.to_numpy()[valid]
        self.text = pc.list_parent_indices(token_lists).to_numpy()[valid]
        self._bounds = np.searchsorted(self.text, np.arange(self.count + 1))
        self.words = pc.utf8_trim(pc.utf8_lower(self.distinct), _STRIP_CHARS)

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum token values per text, given one value per distinct token."""
        sums = np.add.reduceat(
            np.append(token_values.astype(float)[self.kind], 0), self._bounds
        )[:-1]
        return np.where(np.diff(self._bounds) > 0, sums, 0)

    def occurrences(self, pattern: str) -> np.ndarray:
        """Count the regex matches in each distinct token."""
        return pc.count_substring_regex(self.distinct, pattern).to_numpy()


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words followed by their prefix stems of each length, so the lexicon can match unseen inflections."""
    prefixes = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
    stems = (pc.binary_join_element_wise(prefix, "-", "") for prefix in prefixes)
    word_lengths = pc.utf8_length(words).to_numpy()
    return [
        words,
        *(
            pc.if_else(word_lengths >= length, stem, "")
            for length, stem in zip(STEM_LENGTHS, stems)
        ),
    ]


def word_frequencies(
    texts: pa.Array, group_ids: np.ndarray, n_groups: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield a batch's terms and their document frequencies per group, first for words and then for stems."""

    def distinct_pairs(
        term_ids: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(
            np.unique_counts(term_ids.astype(np.int64) * len(texts) + text_ids).values,
            len(texts),
        )

    tokens = Tokens(texts)
    token_ids, token_text_ids = distinct_pairs(tokens.kind, tokens.text)
    for encoded in map(pc.dictionary_encode, _words_and_stems(tokens.words)):
        term_ids, text_ids = distinct_pairs(
            encoded.indices.to_numpy()[token_ids], token_text_ids
        )
        counts = np.bincount(
            term_ids * n_groups + group_ids[text_ids],
            minlength=len(encoded.dictionary) * n_groups,
        )
        yield encoded.dictionary, counts.reshape(-1, n_groups)


def dense_features(
    texts: pa.Array, holdout_folds: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per text; ``holdout_folds`` selects each text's lexicon weight column."""
    tokens = Tokens(texts)
    is_obfuscated = _to_numpy_mask(
        pc.match_substring_regex(tokens.words, _OBFUSCATION_PATTERN)
    )
    words = _deobfuscate(tokens.words, is_obfuscated, lexicon)
    is_insult, is_profanity, is_threat, is_second_person = (
        _to_numpy_mask(pc.is_in(words, pa.array(terms)))
        for terms in (INSULTS, PROFANITY, THREATS, SECOND_PERSON)
    )

    term_ids = np.array(
        [
            pc.index_in(terms, lexicon.words).fill_null(-1).to_numpy()
            for terms in _words_and_stems(words)
        ]
    )
    matched = np.flatnonzero((term_ids >= 0).any(axis=0)[tokens.kind])
    padded_weights = np.pad(lexicon.weights, ((0, 1), (0, 0)))
    weights = padded_weights[
        term_ids[:, tokens.kind[matched]], holdout_folds[tokens.text[matched]]
    ].max(axis=0)
    is_builtin_abuse = is_insult | is_profanity
    abuse_positions = np.union1d(
        np.flatnonzero(is_builtin_abuse[tokens.kind]), matched[weights >= STRONG_WEIGHT]
    )
    distances = _distance_to_nearest(
        abuse_positions, np.flatnonzero(is_second_person[tokens.kind]), tokens.text
    )

    def sum_by_text(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(tokens.text[positions], values, tokens.count)

    def max_by_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.maximum.at(maxima := np.zeros(tokens.count), tokens.text[positions], values)
        return maxima

    n_words = np.maximum(np.bincount(tokens.text, minlength=tokens.count), 1)
    n_chars = np.maximum(tokens.total(tokens.lengths), 1)
    abuse_sum = tokens.total(is_builtin_abuse) + sum_by_text(
        matched, weights * ~is_builtin_abuse[tokens.kind[matched]]
    )
    features = {
        "log_words": np.log(n_words),
        "insult_density": tokens.total(is_insult) / n_words,
        "profanity_density": tokens.total(is_profanity) / n_words,
        "threat_density": tokens.total(is_threat) / n_words,
        "learned_density": sum_by_text(matched, weights) / n_words,
        "strongest_learned": max_by_text(matched, weights),
        "abuse_density": abuse_sum / n_words,
        "log_abuse_count": np.log1p(abuse_sum),
        "second_person_density": tokens.total(is_second_person) / n_words,
        "addressed_abuse_density": sum_by_text(
            abuse_positions[distances <= NEARBY_WORDS]
        )
        / n_words,
        "second_person_closeness": max_by_text(
            abuse_positions, 1 / np.maximum(distances, 1)
        ),
        "capital_rate": tokens.total(tokens.occurrences(r"\p{Lu}")) / n_chars,
        "shouted_word_rate": tokens.total(
            _to_numpy_mask(pc.utf8_is_upper(tokens.distinct)) & (tokens.lengths > 2)
        )
        / n_words,
        "punctuation_rate": tokens.total(tokens.occurrences(r"[\pP\pS]")) / n_chars,
        "exclamation_rate": tokens.total(tokens.occurrences("[!?]")) / n_words,
        "obfuscation_rate": tokens.total(is_obfuscated) / n_words,
        "disguised_abuse_density": sum_by_text(
            abuse_positions[is_obfuscated[tokens.kind[abuse_positions]]]
        )
        / n_words,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _deobfuscate(
    words: pa.Array, is_obfuscated: np.ndarray, lexicon: Lexicon
) -> pa.Array:
    """Normalize the spelling of obfuscated words, unless they are already in the lexicon."""
    mask = is_obfuscated & ~_to_numpy_mask(pc.is_in(words, lexicon.words))
    normalized = [
        re.sub(r"(.)\1{2,}", r"\1", word.translate(LEETSPEAK_TRANSLATION))
        for word in words.filter(mask).to_pylist()
    ]
    return pc.replace_with_mask(words, mask, pa.array(normalized, words.type))


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the token distance from each position to the nearest target in the same text, or infinity if none."""
    distances = np.full(len(positions), np.inf)
    next_idx = np.searchsorted(targets, positions)
    for neighbour_idx in (next_idx - 1, next_idx) if len(targets) else ():
        target = targets.take(neighbour_idx, mode="clip")
        same_text = text_ids[target] == text_ids[positions]
        distances = np.minimum(
            distances, np.where(same_text, np.abs(target - positions), np.inf)
        )
    return distances
