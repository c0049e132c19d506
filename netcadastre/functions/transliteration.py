"""Latin spelling of Ukrainian place names (national romanisation rules of 2010).

Letters map one to one or to short digraphs; є, ї, й, ю, я have a separate
form at the start of a word, and the pair зг is written zgh.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word-initial forms of the iotated letters (lower case).
WORD_START = {"є": "ye", "ї": "yi", "й": "y", "ю": "yu", "я": "ya"}

# Letter -> Latin (lower case); apostrophes and the soft sign are dropped.
LETTERS = {
    "а": "a", "б": "b", "в": "v", "г": "h", "ґ": "g", "д": "d", "е": "e", "є": "ie",
    "ж": "zh", "з": "z", "и": "y", "і": "i", "ї": "i", "й": "i", "к": "k", "л": "l",
    "м": "m", "н": "n", "о": "o", "п": "p", "р": "r", "с": "s", "т": "t", "у": "u",
    "ф": "f", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ь": "", "ю": "iu",
    "я": "ia", "'": "", "’": "", "ʼ": "",
}


def romanize(name: Column) -> Column:
    """Latin spelling of ``name``, each word and each hyphen-joined part capitalised."""
    text = F.lower(F.trim(name))
    text = F.regexp_replace(text, "зг", "zgh")
    for letter, latin in WORD_START.items():
        text = F.regexp_replace(text, f"(^|[\\s-]){letter}", f"$1{latin}")
    for letter, latin in LETTERS.items():
        text = F.regexp_replace(text, letter, latin)
    return F.array_join(F.transform(F.split(text, "-"), lambda part: F.initcap(part)), "-")
