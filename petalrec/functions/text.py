"""Column expressions over review text: keyword hits, emoji names, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default positive review keywords (shop vocabulary, lower-case, NFC).
POSITIVE_KEYWORDS = ["great", "love", "perfect", "mịnla", "thơmvy", "ưngdo", "xịnrô",
                     "mượtka", "tươimi", "sángno"]
# Default negative review keywords.
NEGATIVE_KEYWORDS = ["fake", "awful", "rátmu", "ngứakê", "bếtlo", "tệvô", "khôra", "nổmụn"]

# Default emoji-name lexicons, matched case-sensitively.
POSITIVE_EMOJI = ["red_heart", "thumbs_up", "smiling_face_with_heart_eyes", "ok_hand"]
NEGATIVE_EMOJI = ["pouting_face", "thumbs_down", "crying_face", "face_with_rolling_eyes"]
NEUTRAL_EMOJI = ["neutral_face"]
# Skin-tone suffixes stripped once when an emoji name is not in a lexicon.
SKIN_TONE_SUFFIXES = ["_light_skin_tone", "_medium_light_skin_tone", "_medium_skin_tone",
                      "_medium_dark_skin_tone", "_dark_skin_tone"]

# An emoji name: a Unicode word with an underscore joining two non-empty parts.
EMOJI_NAME_PATTERN = r"(?U)\b\w+(?:_\w+)+\b"


def keyword_hits(lower_text: Column, keywords: list[str]) -> Column:
    """Number of distinct keywords occurring as substrings of an already lower-cased text.

    The text is the variable of a lambda, so that it is computed once and not per keyword.
    """
    if not keywords:
        return F.lit(0)
    words = _array_lit(list(dict.fromkeys(keywords)))
    return F.transform(F.array(lower_text), lambda t: F.size(F.filter(words, lambda w: F.contains(t, w))))[0]


def _array_lit(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def emoji_counts(text: Column, positive: list[str] | None = None,
                 negative: list[str] | None = None, neutral: list[str] | None = None,
                 suffixes: list[str] | None = None) -> Column:
    """Struct(pos, neg, neutral) counts of emoji names in ``text``; null text gives zeros."""
    pos_l = positive if positive is not None else POSITIVE_EMOJI
    neg_l = negative if negative is not None else NEGATIVE_EMOJI
    neu_l = neutral if neutral is not None else NEUTRAL_EMOJI
    suf = suffixes if suffixes is not None else SKIN_TONE_SUFFIXES
    known = _array_lit(pos_l + neg_l + neu_l)
    strip_re = "(" + "|".join(suf) + ")$" if suf else "$^"
    # Every name has an underscore; most texts have none and need no search.
    names = F.when(F.contains(text, F.lit("_")), F.regexp_extract_all(text, F.lit(EMOJI_NAME_PATTERN), F.lit(0))
                   ).otherwise(F.array().cast("array<string>"))
    fixed = F.transform(names, lambda x: F.when(F.array_contains(known, x), x)
                        .otherwise(F.regexp_replace(x, strip_re, "")))

    def count(lex: list[str]) -> Column:
        arr = _array_lit(lex)
        return F.size(F.filter(fixed, lambda x: F.array_contains(arr, x))).cast("int")

    return F.struct(count(pos_l).alias("pos"), count(neg_l).alias("neg"),
                    count(neu_l).alias("neutral"))


def emoji_delta(pos: Column, neg: Column) -> Column:
    """Quality adjustment from emoji counts: small bonus for positive, larger penalty for negative."""
    return F.least(F.lit(0.03) * pos, F.lit(0.10)) - F.least(F.lit(0.05) * neg, F.lit(0.15))


def word_count(text: Column) -> Column:
    """Number of white-space separated words of a trimmed, non-blank text."""
    return F.size(F.split(text, r"\s+"))


def distinct_char_ratio(lower_text: Column) -> Column:
    """Distinct characters ÷ characters, spaces removed (1 for an empty text)."""
    squeezed = F.replace(lower_text, F.lit(" "), F.lit(""))
    n = F.length(squeezed)
    distinct = F.size(F.array_distinct(F.split(squeezed, "")))
    return F.when(n == 0, F.lit(1.0)).otherwise(distinct / F.greatest(n, F.lit(1)))
