"""Synthetic annotated sentences for training when no labelled data is available.

Random values in common PII formats are embedded in random words, with or without a preceding
context keyword. Hard negatives such as dates, order numbers and checksums are embedded the same way
but left unannotated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerlens.llm.pii.candidates import CONTEXT_KEYWORDS

# The alphabet that each template placeholder is sampled from.
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "&": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

# Templates labelled as PII unless preceded by a "harmless" keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "&&&&.&&& at &&&&& dot com",
        "&&&&&[at]&&&&[dot]org",
        "&&&## (at) &&&&&&.net",
    ),
    "ip": (
        "2001:%%%:%%%%::%%%%:%%",
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "fe80::%%%%:%%%",
    ),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0### #######",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "ES##" + " ####" * 5,
    ),
    "secret": ("sk_#" + "*" * 28, "#" + "*" * 39, "pat-#" + "*" * 22),
}
# Templates labelled as PII only when preceded by a keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "card": ("#" * 14, "#" * 19),
    "phone": ("#" * 10, "### ####"),
    "ssn": ("#" * 9, "### ## ####"),
    "secret": (
        "#" + "%" * 31,
        "#" + "%" * 39,
        "#" + "%" * 63,
        "#" + "^" * 19,
        "#" + "^" * 39,
    ),
}
# Templates never labelled as PII: dates, times, amounts, versions, ISBNs, links and identifiers.
_NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/1#/20##",
        "19## 19## 20## 20##",
        "19##-20##",
        "1#:3#:0#",
    ),
    *("##", "####", "######", "# ### ###", "#####.##", "3.##############", "## ## ##"),
    *("1#.0.1####.###", "978-#-###-#####-#", "978" + "#" * 10, "16" + "#" * 11),
    *(
        "&&&& at &&&&&.com 20##",
        "&&&&&-&&&-&&&&&&&-&&&&-20##",
        "&&&&&&_&&&&&&&_&&&&&&_v#",
    ),
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
)
_PREFIXES = ("", "&&& &&&&& ", "&&&&&&, && &&&& ", "&&&& &&&&&&&. &&& &&&&& && ")
_CONNECTORS = (" ", ": ", " is ", ' = "', " && &&& ")
_SUFFIXES = ("", ".", ", &&&& &&", " &&& &&&&&&.", '" &&&&')


def generate_synthetic_examples(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Generate `count` texts with annotated `spans`. The output is deterministic."""
    cases = [
        (None, template, keywords)
        for template in _NON_PII_TEMPLATES
        for keywords in ((), CONTEXT_KEYWORDS["harmless"])
    ]
    for templates_by_kind, is_unambiguous in (
        (_UNAMBIGUOUS_TEMPLATES, True),
        (_AMBIGUOUS_TEMPLATES, False),
    ):
        for kind, template in (
            (kind, template)
            for kind in templates_by_kind
            for template in templates_by_kind[kind]
        ):
            cases += [
                (kind, template, CONTEXT_KEYWORDS[kind]),
                (kind if is_unambiguous else None, template, ()),
            ]
            cases += (
                [(None, template, CONTEXT_KEYWORDS["harmless"])]
                if kind not in ("email", "ip", "iban")
                else []
            )
    kinds, templates, keyword_lists = zip(*cases)

    def pick(options: Column, salt: str) -> Column:
        return options[pmod(xxhash64("id", lit(salt)), size(options))]

    def fill_template(template: Column, salt: str) -> Column:
        def sample_char(symbol: Column, position: Column) -> Column:
            alphabets = [
                when(symbol == placeholder, chars)
                for placeholder, chars in _PLACEHOLDERS.items()
            ]
            alphabet = coalesce(*alphabets, symbol)
            char_index = pmod(xxhash64("id", lit(salt), position), length(alphabet))
            return alphabet.substr(char_index.cast("int") + 1, lit(1))

        return array_join(
            transform(array_remove(split(template, ""), ""), sample_char), ""
        )

    keyword = pick(
        split(pick(lit([",".join(words) for words in keyword_lists]), "case"), ","),
        "cue",
    )
    keyword_phrase = when(
        keyword != "", concat(keyword, pick(lit(list(_CONNECTORS)), "joint"))
    )
    prefix = fill_template(pick(lit(list(_PREFIXES)), "lead-in"), "lead-in")
    parts = spark.range(count).select(
        col("id").alias("doc_id"),
        pick(lit(list(kinds)), "case").alias("kind"),
        concat_ws("", prefix, keyword_phrase).alias("before"),
        fill_template(pick(lit(list(templates)), "case"), "value").alias("value"),
        fill_template(pick(lit(list(_SUFFIXES)), "ending"), "ending").alias("after"),
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts.select(
        "doc_id",
        concat("before", "value", "after").alias("text"),
        F.filter(array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )
