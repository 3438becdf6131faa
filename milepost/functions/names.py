"""Station name normalization for matching across publishers."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.text import ColumnOrName, stated, trim_to_null

# Letters with no Unicode decomposition into a base letter and a combining mark.
_SPECIAL_LETTER_MAP = {
    "ß": "s",
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "ı": "i",
    "æ": "a",
    "œ": "o",
}
# Accented Latin letters mapped to their ASCII base letters via NFD decomposition.
_ACCENTED_LETTER_MAP = {
    letter: plain
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}
_ASCII_FOLDING_MAP = _ACCENTED_LETTER_MAP | _SPECIAL_LETTER_MAP

# Tokens that do not distinguish stations: parenthesized remarks, platform labels and words for "station".
_NAME_NOISE_PATTERN = (
    r"\([^)]*\)"
    r"|\b(platform|track|gleis|quai|voie|binario|spoor) \w+"
    r"|\b(gare( de| du| d')?|station|bahnhof|stazione( di)?|estacion( de)?)\b"
)


def name_key(name: ColumnOrName) -> Column:
    """Lowercase a name, strip accents, punctuation and noise tokens, and collapse repeated letters; null if empty."""
    ascii_folded = F.translate(
        F.lower(stated(name)),
        "".join(_ASCII_FOLDING_MAP),
        "".join(_ASCII_FOLDING_MAP.values()),
    )
    without_noise = F.regexp_replace(
        F.regexp_replace(ascii_folded, r"\p{M}+", ""), _NAME_NOISE_PATTERN, " "
    )
    alphanumeric = F.regexp_replace(without_noise, r"[^\p{L}\p{N}]+", " ")
    return trim_to_null(F.regexp_replace(alphanumeric, r"(\p{L})\1+", "$1"))
