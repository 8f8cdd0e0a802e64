"""Patterns for detecting PII and secrets, and functions to extract and parse their mentions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    try_to_date,
    when,
)

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Anna Barbara Carmen Catherine Claire Elena Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary María Monika Olivia
        Patricia Priya Sarah Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Andrew Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier John
        Joseph José Juan Klaus Luis Manuel Matthew Michael Miguel Mohammed Paul Peter Pierre Richard
        Robert Stefan Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна""".split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей""".split(),
    ("greek", "female"): "Αγγελική Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

PERSON, BIRTH_DATE = "person", "birth_date"

# Supported birth date formats. Ambiguous dates are parsed with the first matching format.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "dd.MM.yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "d MMMM yyyy",
    "MMMM d, yyyy",
)

_TITLE = (
    r"(?:(?:Mrs|Mr|Ms|Dr|Prof|Mme|Sra|Sr)\.?|Frau|Herr|Madame|Monsieur|Señora|Señor)"
)
_GIVEN = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
_INTRODUCTION = (
    r"(?:[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo)"
)
_NAME = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_PARTICLE = r"(?:van(?: de[nr]?)?|von(?: der)?|de(?: la| los|l|s)?|d[aiu]|bin)"
_NEXT_NAME = rf" (?:\p{{Lu}}\. ){{0,2}}(?:{_PARTICLE} )?(?!{_TITLE} ){_NAME}"
_FULL_NAME = rf"(?:{_INTRODUCTION}|(?=\p{{Lu}}\p{{Ll}})(?:{_TITLE}|{_GIVEN}))(?:{_NEXT_NAME}){{1,4}}"
# Gender-specific suffixes of Slavic, Greek and Icelandic surnames.
_GENDERED_SUFFIX = (
    r"(?<=\p{L}{3})(?:[ое]ва?|ина?|ский|ская|[oe]v[aá]?|sk[ia]|ος|ου|ης|dóttir|sson)"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_WORD_CHARACTER = r"[\p{LC}\d]"
_HOUSE_NUMBER = r"\d{1,5}+[A-Za-z]?"
# Street types that follow the street name, form a compound with it, or precede it.
_STREET_TYPE_SUFFIX = r"(?:Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave|Rd|Blvd)"
_STREET_TYPE_COMPOUND = r"(?:straße|strasse|gasse|allee|straat|laan|gracht)"
_STREET_TYPE_PREFIX = r"(?:[Rr]ue|avenue|boulevard|[Cc]alle|[Aa]venida)"


class EntityKind(NamedTuple):
    """Regex patterns for one entity kind: a ``lead`` prefix followed by a ``value``.

    The prefix and the value's ``ending`` suffix are preserved when a mention is replaced.
    """

    name: str
    lead: str
    value: str
    ending: str = ""


# All entity kinds except persons. If several match the same text, the first takes precedence.
ENTITY_KINDS = (
    EntityKind(
        "email",
        "",
        r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
        ending=r"\.\p{L}+",
    ),
    EntityKind(
        "secret",
        r"""(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)"""
        r"""["']? {0,3}(?:= {0,3}["']?|: {0,3}(?:["']|(?=[^\s\d]*+\d)))""",
        r"""[^\s"']{6,}+""",
    ),
    EntityKind("access_key", "AKIA|gh[opsu]_|sk-|xox[bp]-", r"[\w-]{16,}"),
    EntityKind("web_token", "eyJ", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    EntityKind("iban", "", r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    EntityKind("card", "", r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}"),
    EntityKind("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    EntityKind("ipv4", "", _IPV4),
    EntityKind(
        "ipv6",
        "",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    EntityKind("mac_address", "", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"),
    EntityKind(
        "phone",
        r"(?:\+?1[ .-]?)?",
        r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}",
    ),
    EntityKind(
        "phone",
        r"\+(?:\d{1,3}(?!\d)|[17]|\d\d)",
        rf"(?: ?\(\d{{1,4}}\))?(?:(?! {_IPV4})[ .-]?\d){{7,12}}",
    ),
    EntityKind(
        BIRTH_DATE,
        r"(?i:born(?: on)?|date of birth|dob|geboren am|née? le|nacid[oa] el):? ",
        r"\d{4}-\d\d-\d\d|(?:\d\d[./]\d\d[./]|\d\d? \p{L}{3,9} |\p{L}{3,9} \d\d?, )\d{4}",
    ),
    EntityKind(
        "street",
        f"{_HOUSE_NUMBER} ",
        f"(?:{_NAME} ){{1,3}}{_STREET_TYPE_SUFFIX}",
        f" {_STREET_TYPE_SUFFIX}",
    ),
    EntityKind(
        "street",
        "",
        rf"(?=\p{{Lu}}\p{{Ll}}++ \d)\p{{L}}{{3,30}}{_STREET_TYPE_COMPOUND} {_HOUSE_NUMBER}(?![.-]\d)",
        f"{_STREET_TYPE_COMPOUND} {_HOUSE_NUMBER}",
    ),
    EntityKind(
        "street",
        f"{_HOUSE_NUMBER},? {_STREET_TYPE_PREFIX} (?:{_PARTICLE} )?",
        f"{_NAME}(?: {_NAME})?",
    ),
    EntityKind(
        "street",
        f"{_STREET_TYPE_PREFIX} (?:{_PARTICLE} )?",
        rf"{_NAME}(?: {_NAME})?,? {_HOUSE_NUMBER}(?![.-]\d)",
        f",? {_HOUSE_NUMBER}",
    ),
)


def luhn_sum_sql(digits: str) -> str:
    """Return SQL for the Luhn sum of a card number, which is a multiple of 10 if it is valid."""
    weighted = (
        f"transform(split(reverse({digits}), ''), (d, i) -> int(d) * (1 + i % 2))"
    )
    return f"aggregate({weighted}, 0, (total, d) -> total + if(d > 9, d - 9, d))"


def parse_date(text: Column) -> Column:
    """Parse text into a ``(date, format)`` struct, or null if no supported format matches."""
    candidates = ((try_to_date(text, fmt), lit(fmt)) for fmt in DATE_FORMATS)
    return coalesce(
        *(
            when(date.isNotNull(), struct(date.alias("date"), fmt.alias("format")))
            for date, fmt in candidates
        )
    )


def build_mention_pattern(name_patterns: Column) -> Column:
    """Build a regex that matches any entity kind, using ``name_patterns`` for person names."""
    kind_patterns = "|".join(
        f"(?:{kind.lead})(?:{kind.value})" for kind in ENTITY_KINDS
    )
    alternatives = concat_ws("|", lit(kind_patterns), name_patterns)
    return concat(
        lit(f"(?<!{_WORD_CHARACTER})(?:"), alternatives, lit(f")(?!{_WORD_CHARACTER})")
    )


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Return the rows whose ``text`` contains an entity, with ``mentions`` in order of appearance.

    Full names are detected by a title, a known given name or a phrase like "my name is". Their
    words are collected in ``names``, and every occurrence of those words counts as a mention.
    Titles, initials and particles like "van" are excluded from ``names``.
    """
    mention_pattern = build_mention_pattern(lit(_FULL_NAME))
    full_names = F.filter("found", lambda mention: mention.rlike(rf"^{_FULL_NAME}\z"))
    stripped_names = regexp_replace(
        array_join(full_names, "\n"), f"(?m)^({_INTRODUCTION}|{_TITLE}) ", ""
    )
    name_tokens = regexp_extract_all(stripped_names, lit(_NAME), 0)
    second_pass_matches = regexp_extract_all(
        "text", build_mention_pattern(col("names")), 0
    )
    return (
        docs.filter(regexp_like("text", mention_pattern))
        .withColumn("found", regexp_extract_all("text", mention_pattern, 0))
        .withColumn("names", sort_array(array_distinct(name_tokens), asc=False))
        .withColumn(
            "mentions",
            when(size("names") > 0, second_pass_matches).otherwise(col("found")),
        )
        .drop("found")
    )


def with_mention_parts(mentions: DataFrame) -> DataFrame:
    """Parse each ``mention`` into ``kind``, ``lead``, ``core``, ``ending`` and ``identity``.

    ``identity`` is the lowercased core without punctuation (IPv4 addresses keep their dots), so
    formatting variants of an entity share it. A known given name goes entirely into ``lead``.
    ``kind`` is null for false positives: card numbers that fail the Luhn check, fully masked
    secrets and invalid dates.
    """
    mention = col("mention")

    def extract_parts(kind: EntityKind) -> Column:
        lead = regexp_extract(mention, rf"^({kind.lead})(?:{kind.value})\z", 1)
        value = substr(mention, length(lead) + 1)
        ending = (
            regexp_extract(value, rf"(?:{kind.ending})\z", 0)
            if kind.ending
            else lit("")
        )
        parts = struct(
            lit(kind.name).alias("kind"), lead.alias("lead"), ending.alias("ending")
        )
        return when(mention.rlike(rf"^(?:{kind.lead})(?:{kind.value})\z"), parts)

    all_kinds = (
        *ENTITY_KINDS,
        EntityKind(PERSON, _GIVEN, ""),
        EntityKind(PERSON, "", _NAME, _GENDERED_SUFFIX),
    )
    core_sql = "substr(mention, length(lead) + 1, length(mention) - length(lead) - length(ending))"
    is_invalid_card = expr(f"kind = 'card' AND {luhn_sum_sql('identity')} % 10 > 0")
    is_masked = expr("kind = 'secret' AND identity = ''")
    is_invalid_date = (col("kind") == BIRTH_DATE) & parse_date(col("core")).isNull()
    normalized = regexp_replace(lower("core"), r"[^\p{L}\p{N}]", "")
    return (
        mentions.select("*", inline(array(coalesce(*map(extract_parts, all_kinds)))))
        .withColumn("core", expr(core_sql))
        .withColumn(
            "identity", when(col("kind") == "ipv4", col("core")).otherwise(normalized)
        )
        .withColumn(
            "kind", when(~(is_invalid_card | is_masked | is_invalid_date), col("kind"))
        )
    )
