"""Dense document-level features for toxicity classification. Each distinct word is processed once per batch."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crm_lake.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    split_words,
)

# Stems are word prefixes of this length. They match inflected forms missing from the labelled data.
STEM_LENGTH = 5

FEATURES = (
    "log_words",
    *(
        f"{kind}_{stat}"
        for kind in ("word", "stem")
        for stat in ("worst", "severe", "total", "density")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_SEVERE_THRESHOLD = 0.5
_PROXIMITY_WINDOW = 5
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine euch "
    "tu toi ton tes vous votre tú usted ustedes vosotros"
).split()
# Digits and symbols commonly substituted for similar-looking letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}


@dataclass(frozen=True)
class Lexicon:
    """Lookup tables of lowercase `words` and `stems`, each mapping a `term` to a `severity` from 0 to 1."""

    words: pa.Table
    stems: pa.Table


def text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of FEATURES per text. Null or blank texts produce all zeros."""
    words = split_words(texts)
    text_indices = parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    trimmed = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    lowercased = pc.utf8_lower(trimmed)

    def sum_per_text(value_by_word: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero((value_by_word != 0)[words.codes])
        return np.bincount(
            text_indices[positions], value_by_word[words.codes[positions]], len(texts)
        )

    def mean_per_text(value_by_word: np.ndarray) -> np.ndarray:
        return sum_per_text(value_by_word) / np.maximum(n_words, 1)

    columns = [np.log1p(n_words)]
    severities = _lookup_severities(lowercased, lexicon)
    for severity in severities:
        positions, max_severity = np.flatnonzero((severity > 0)[words.codes]), np.zeros(
            len(texts)
        )
        np.maximum.at(
            max_severity, text_indices[positions], severity[words.codes[positions]]
        )
        columns += [
            max_severity,
            sum_per_text(severity >= _SEVERE_THRESHOLD),
            sum_per_text(severity),
            mean_per_text(severity),
        ]

    is_second_person = _to_numpy(pc.is_in(lowercased, pa.array(_SECOND_PERSON)))
    hits = np.flatnonzero((severities[0] > 0)[words.codes])
    pronoun_mask = is_second_person[words.codes]
    window_offsets = np.arange(-_PROXIMITY_WINDOW, _PROXIMITY_WINDOW + 1)
    first = words.offsets[text_indices[hits], None]
    last = words.offsets[text_indices[hits] + 1, None] - 1
    window_indices = np.clip(hits[:, None] + window_offsets, first, last)
    proximity = (
        pronoun_mask[window_indices] / np.maximum(np.abs(window_offsets), 1)
    ).max(axis=1)
    columns += [
        mean_per_text(is_second_person),
        np.bincount(
            text_indices[hits], proximity * severities[0][words.codes[hits]], len(texts)
        ),
    ]

    is_obfuscated = ~_to_numpy(pc.utf8_is_alpha(lowercased))
    is_obfuscated[is_obfuscated] = _to_numpy(
        pc.match_substring_regex(
            lowercased.filter(is_obfuscated), r"\pL[0-9@$!*#._]+\pL"
        )
    )
    columns += [
        mean_per_text(
            _to_numpy(pc.utf8_is_upper(trimmed))
            & (_to_numpy(pc.utf8_length(trimmed)) > 1)
        ),
        mean_per_text(
            _to_numpy(pc.utf8_length(words.vocabulary))
            - _to_numpy(pc.utf8_length(trimmed))
        ),
        mean_per_text(_to_numpy(pc.ends_with(words.vocabulary, "!"))),
        mean_per_text(is_obfuscated),
    ]
    return np.column_stack(columns)


def _lookup_severities(words: pa.Array, lexicon: Lexicon) -> list[np.ndarray]:
    """Return each word's severity in the word lexicon and in the stem lexicon.

    Words containing digits or symbols take the maximum severity of their letter runs and deobfuscated spelling.
    """
    non_alpha_indices = np.flatnonzero(~_to_numpy(pc.utf8_is_alpha(words)))
    deobfuscated = words.take(non_alpha_indices)
    letter_runs = pc.split_pattern_regex(deobfuscated, r"\PL+")
    for symbol, letter in _LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    variants = pa.concat_arrays(
        [
            words,
            pc.replace_substring_regex(deobfuscated, r"\PL+", ""),
            letter_runs.flatten(),
        ]
    )
    word_indices = np.concatenate(
        [
            np.arange(len(words)),
            non_alpha_indices,
            non_alpha_indices[
                parent_indices(lengths_to_offsets(list_lengths(letter_runs)))
            ],
        ]
    )

    def get_max_severity(forms: pa.Array, terms: pa.Table) -> np.ndarray:
        matches = pc.index_in(forms, terms["term"].combine_chunks())
        severity = np.zeros(len(words))
        np.maximum.at(
            severity,
            word_indices[_to_numpy(matches.is_valid())],
            terms["severity"].take(matches.drop_null()),
        )
        return severity

    return [
        get_max_severity(variants, lexicon.words),
        get_max_severity(
            pc.utf8_slice_codeunits(variants, 0, STEM_LENGTH), lexicon.stems
        ),
    ]


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
