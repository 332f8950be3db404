"""Text normalization, tokenization and stemming for search. Pages and queries use the same expressions."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that decomposes into an ASCII letter and accents is below U+2200.
_BASE_LETTERS = {
    letter: base.lower()
    for letter in map(chr, range(0x2200))
    if (base := unicodedata.normalize("NFD", letter)[0]) in string.ascii_letters
}

# Character classes and suffixes of the Swedish Snowball stemmer, adapted to accent-folded text.
VOWELS = "aeiouy"
INFLECTION_SUFFIXES = (
    "a arna erna heterna orna ad e ade ande arne are aste en anden aren heten ern ar er heter or "
    "as arnas ernas ornas es ades andes ens arens hetens erns at andet het ast"
).split()
VALID_S_ENDINGS = "bcdfghjklmnoprtvy"
CONSONANT_PAIRS = "dd gd nn dt gt kt tt".split()


def _build_stem_pattern() -> str:
    """Build a regex that matches a whole word and captures its stem.

    The stemmer strips up to three suffixes from the word's R1 region: an inflection, then the second letter of a
    consonant pair, then a derivation (lig, ig, els, or the t of fullt). The stem therefore ends at the first position
    in R1 where the rest of the word matches such a suffix sequence. The only sequence that never occurs is a bare
    "els", because its s is stripped first as an inflection.
    """
    inflection = (
        rf"(?:{'|'.join(INFLECTION_SUFFIXES)}|(?<=[{VALID_S_ENDINGS}])s)?(?![a-z])"
    )
    consonant = f"[a-z&&[^{VOWELS}]]"
    before_r1 = rf"(?>[{VOWELS}]{consonant}[a-z]|{consonant}*+[{VOWELS}]++{consonant})"
    stem_end = "|".join(
        [
            "(?![a-z])",
            rf"(?=[{''.join(sorted({suffix[0] for suffix in INFLECTION_SUFFIXES}))}s])(?={inflection})",
            rf"(?=(?:l?ig[dt]?|els(?=[a-z])){inflection})",
            rf"full(?=tt?{inflection})",
            rf"(?=(?:{'|'.join(CONSONANT_PAIRS)}){inflection})[a-z]",
        ]
    )
    return rf"({before_r1}[a-z]*?(?:{stem_end})|[a-z]++)[a-z]*+"


_STEM_PATTERN = _build_stem_pattern()


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase Latin letters and strip their accents, whether precomposed or combining."""
    without_combining_marks = F.regexp_replace(text, r"\p{M}", "")
    return F.translate(
        without_combining_marks, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )


def tokens(text: Column | str) -> Column:
    """Fold case and accents, then return the ``[a-z]+`` tokens in order."""
    return F.regexp_extract_all(fold_case_and_accents(text), F.lit("[a-z]+"), 0)


def stem(token: Column | str) -> Column:
    return F.regexp_extract(token, _STEM_PATTERN, 1)


def terms(text: Column | str, stemmed: bool = True) -> Column:
    """Return the tokens of ``text`` in order, stemming each one unless ``stemmed`` is false."""
    return (
        F.regexp_extract_all(fold_case_and_accents(text), F.lit(_STEM_PATTERN), 1)
        if stemmed
        else tokens(text)
    )
