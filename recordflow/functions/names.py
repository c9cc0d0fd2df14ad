"""Comparing names by the rules of Unicode."""

from __future__ import annotations

import hmac
from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(name: Column | str) -> Column:
    """The name without white space at its ends."""
    return F.btrim(name, F.lit(WHITE_SPACE))


@F.pandas_udf(StringType())
def caseless(names: pd.Series) -> pd.Series:
    """A text that is equal for names that match without regard to case or to how accents are composed."""
    return names.map(lambda name: normalize("NFD", normalize("NFD", name).casefold()), na_action="ignore")


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """The text with full case folding, accents composed as far as possible."""
    return names.map(lambda name: normalize("NFC", name.casefold()), na_action="ignore")


def pseudonym(value: Column, secret: bytes, purpose: str) -> Column:
    """A token that stands for a text: equal for equal texts, and nothing can be learned from it without the ``secret``.

    Tokens are keyed SHA-256 digests. Each ``purpose`` has its own, so that columns can't
    be matched with each other. The work is done in Python because literals of Spark
    expressions, and with them the secret, would show up in plans and logs.
    """
    key = hmac.digest(secret, purpose.encode(), "sha256")

    @F.pandas_udf(StringType())
    def token(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hmac.digest(key, text.encode("utf-8", "surrogatepass"), "sha256").hex(), na_action="ignore")

    return token(value)
