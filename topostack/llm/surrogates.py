"""Replace personal data by made-up values that look the same, with built-in functions only.

A surrogate is drawn from a keyed hash of the entity, character by character: a digit for a digit,
and a vowel or consonant of the same script for a letter. It is then given the case and punctuation
of each mention. So a text reads as before, and one entity is the same stranger in every document.
"""

from __future__ import annotations

import hashlib
import hmac
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    posexplode,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    unix_date,
    when,
    xxhash64,
    zip_with,
)

from topostack.frames import union_all
from topostack.functions.names import apply_renames, sql_string_literal
from topostack.llm.entities import (
    ALL_GIVEN_NAMES,
    BIRTH_DATE,
    GIVEN_NAMES,
    PERSON,
    luhn_sum_sql,
    build_mention_pattern,
    extract_mentions,
    with_mention_parts,
    parse_date,
)
from topostack.llm.records import column, document_key, unwrap_record, wrap_record
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import (
    MaterializedFrame,
    materialize,
    write_scratch_table,
)

# A character of the first class that it fits is replaced by one of that class's characters.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρστφχ"),
    (r"\p{IsHebrew}", "אבגדהוזחטילמנסערשת"),
    (r"\p{IsArabic}", "ابتجحدرزسعفقكلمنهوي"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवसह"),
    (r"[\p{IsHiragana}\p{IsKatakana}]", "あいかきさしたちなにはまみやらり"),
    (r"\p{IsHangul}", "강김민박서수영윤이정준지최현"),
    (r"\p{IsHan}", "中光华国山平文明李林海王田金"),
    (r"(?s).", "bcdfghjklmnprstvwz"),
)

# After this many collisions in a row an entity's format is taken to be full, and is lengthened.
ATTEMPTS_PER_LENGTH = 8

# A date of birth moves within its span of this many days, so an age stays about the same.
DATE_SPAN_DAYS = 730


def hmac_sha256(key: bytes, message: Column) -> Column:
    """HMAC-SHA-256 of a text, in hexadecimal."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner_pad, outer_pad = (
        lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C)
    )
    inner = unhex(sha2(concat(inner_pad, message.cast("binary")), 256))
    return sha2(concat(outer_pad, inner), 256)


def build_given_name_mapping(key: bytes) -> dict[str, str]:
    """A keyed cycle through the given names of each script and gender: one to one, none fixed."""
    cycles = [
        sorted(names, key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        for names in GIVEN_NAMES.values()
    ]
    return {name: cycle[at - 1] for cycle in cycles for at, name in enumerate(cycle)}


def _iban_remainder_sql(iban: str) -> str:
    values = f"transform(split(substr({iban}, 5) || left({iban}, 4), ''), c -> int(conv(c, 36, 10)))"
    return f"aggregate({values}, 0, (rest, v) -> (rest * if(v > 9, 100, 10) + v) % 97)"


def _generate_candidates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """``(kind, identity, surrogate)``: what each entity draws at this attempt."""
    extra = attempt // ATTEMPTS_PER_LENGTH
    classes = " ".join(
        f"WHEN c RLIKE {sql_string_literal(fits)} THEN '{chars}'"
        for fits, chars in ALPHABETS
    )
    # Neither the area code nor the exchange of a phone number may begin with 0 or 1.
    alphabets = f"""transform(split(identity || repeat(right(identity, 1), {extra}), ''),
        (c, i) -> CASE WHEN is_hex AND c >= 'a' THEN 'abcdef'
                       WHEN kind = 'phone' AND i IN (0, 3) THEN '23456789' {classes} END)"""
    drawn = f"""array_join(transform({alphabets},
        (chars, i) -> substr(chars, int(pmod(xxhash64(seed, i), length(chars))) + 1, 1)), '')"""
    # An octet keeps its number of digits at first, then may be any, and last more octets are added.
    address = f"""array_join(transform(split(identity || repeat('.0', {extra - 1}), '[.]'),
        (octet, i) -> string(CASE if({extra} = 0, length(octet), 0)
            WHEN 1 THEN pmod(xxhash64(seed, i), 10)
            WHEN 2 THEN pmod(xxhash64(seed, i), 90) + 10
            WHEN 3 THEN pmod(xxhash64(seed, i), 155) + 100
            ELSE pmod(xxhash64(seed, i), 255) END)), '.')"""
    # A card keeps its network's digit and an account its country, and both get valid check digits.
    card = "left(identity, 1) || substr(drawn, 3)"
    card_check = f"""pmod(-{luhn_sum_sql(f"{card} || '0'")}, 10)"""
    account_check = f"""98 - {_iban_remainder_sql("left(identity, 2) || '00' || substr(drawn, 5)")}"""
    surrogate = f"""CASE kind
        WHEN 'ipv4' THEN {address}
        WHEN 'card' THEN {card} || string({card_check})
        WHEN 'iban' THEN left(identity, 2) || lpad(string({account_check}), 2, '0')
            || substr(drawn, 5)
        ELSE drawn END"""
    seed = hmac_sha256(key, concat_ws(" ", "kind", lit(str(attempt)), "identity"))
    is_hex = (col("kind") != PERSON) & col("identity").rlike("^[0-9a-f]+$")
    return (
        entities.withColumns({"seed": seed, "is_hex": is_hex})
        .withColumn("drawn", expr(drawn))
        .selectExpr("kind", "identity", f"{surrogate} AS surrogate")
    )


def assign_surrogates(entities: MaterializedFrame, key: bytes) -> MaterializedFrame:
    """Add a ``surrogate`` to distinct ``(kind, identity)`` rows, unlike any other and any identity.

    All entities draw at once. A draw fails if it is a real entity, was given out before, or is
    shared with a smaller identity; those that failed draw again.
    """
    taken = [entities.rows.selectExpr("kind", "identity AS surrogate")]
    given_names = [name.lower() for name in ALL_GIVEN_NAMES]
    waiting, settled = entities, []
    for attempt in count():
        proposals = materialize(_generate_candidates(waiting.rows, key, attempt))
        place = ["kind", "surrogate"]
        clashes = skew_aware_join(
            union_all(taken), proposals, place, "left_semi", spread_by=place
        )
        unused = proposals.rows.join(clashes, place, "left_anti")
        free = unused.filter(~col("surrogate").isin(given_names))
        first_claims = free.groupBy(*place).agg(F.min("identity").alias("identity"))
        winners = write_scratch_table(first_claims, "surrogates")
        settled.append(winners.rows)
        if winners.n_rows == waiting.n_rows:
            return materialize(union_all(settled)) if attempt else winners
        taken.append(winners.rows.select(place))
        losers = waiting.rows.join(winners.rows, ["kind", "identity"], "left_anti")
        waiting = write_scratch_table(losers, "waiting")


def _shift_date(text: Column, key: bytes) -> Column:
    """A date in the same format. Each span of days is rotated by the key: one to one, none fixed.

    Dates cannot be drawn like other surrogates, since a large corpus leaves no day unused.
    """
    written = parse_date(text)
    day = unix_date(written["date"])
    start = day - pmod(day, lit(DATE_SPAN_DAYS))
    seed = hmac_sha256(key, concat_ws(" ", lit(BIRTH_DATE), start))
    turn = 1 + pmod(xxhash64(seed), lit(DATE_SPAN_DAYS - 1))
    moved = date_from_unix_date(
        (start + pmod(day + turn, lit(DATE_SPAN_DAYS))).cast("int")
    )
    return call_function("date_format", moved, written["format"])


def _format_surrogate_sql() -> str:
    """SQL for the ``surrogate`` with the case and punctuation of the ``core``.

    Characters are sorted into place, since appending them one by one takes quadratic time and a
    secret can have any length. What a lengthened surrogate has over goes to the end.
    """
    alphanumeric = sql_string_literal(r"[\p{L}\p{N}]")
    characters = (
        "transform(split(core, ''), (c, i) -> named_struct('place', i, 'c', c))"
    )
    staying = f"filter({characters}, x -> x.c NOT RLIKE {alphanumeric})"
    going = f"filter({characters}, x -> x.c RLIKE {alphanumeric})"
    n_going = f"regexp_count(core, {alphanumeric})"
    coming = f"""zip_with({going}, split(left(surrogate, {n_going}), ''),
        (x, c) -> named_struct('place', x.place, 'c', if(x.c = lower(x.c), c, upper(c))))"""
    in_place = f"array_join(sort_array(concat({staying}, {coming})).c, '')"
    return f"{in_place} || substr(surrogate, {n_going} + 1)"


def _build_replacement(key: bytes) -> Column:
    """Another given name or date, or else a mention's surrogate, cased and punctuated like it."""
    drawn = expr(
        f"coalesce(if(kind = 'ipv4', surrogate, {_format_surrogate_sql()}), core)"
    )
    core = when(col("kind") == BIRTH_DATE, _shift_date(col("core"), key)).otherwise(
        drawn
    )
    return concat(
        apply_renames(col("lead"), build_given_name_mapping(key)), core, "ending"
    )


def replace_personal_data(
    docs: DataFrame, key: bytes, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with a surrogate for every mention, and the ``replacements`` that were made.

    :mod:`topostack.llm.entities` lists what is found. Equal entities get one surrogate in all
    documents and spellings, different ones never share one, and none equals a real entity of the
    corpus, except that given names trade places within their script and gender, and dates of birth
    within two years. An address keeps its house number in a made-up street. The same key and
    corpus give the same result. The key is part of the query plan, and the scratch space holds
    what was found, so guard both like the corpus.

    ``replacements`` lists each mention's ``kind`` and ``surrogate``, never the original. A text
    without mentions, null and empty ones included, is unchanged and has an empty list. Every row
    comes back, also with a null or repeated id. Other columns pass through unless an output has
    their name, and no rows give no rows.
    """
    if not key:
        raise ValueError("the key must not be empty")
    keyed = wrap_record(
        docs, document=document_key(id_col, text_col), text=column(text_col)
    )
    found = write_scratch_table(
        extract_mentions(keyed.drop("record")).drop("text"), "found"
    ).rows.distinct()
    listed = found.select(
        "document", posexplode("mentions").alias("position", "mention")
    )
    mentions = write_scratch_table(with_mention_parts(listed), "mentions").rows
    is_drawn = (col("kind") != BIRTH_DATE) & (col("identity") != "")
    entities = mentions.filter(is_drawn).select("kind", "identity").distinct()
    surrogates = assign_surrogates(write_scratch_table(entities, "entities"), key)

    edit = struct("position", "kind", _build_replacement(key).alias("surrogate"))
    edits = (
        skew_aware_join(
            mentions, surrogates, ["kind", "identity"], "left", spread_by=["document"]
        )
        .select("document", edit.alias("edit"))
        .groupBy("document")
        .agg(sort_array(collect_list("edit")).alias("edits"))
        .join(found.select("document", "names"), "document")
    )
    edited = skew_aware_join(
        keyed.drop("text"),
        materialize(edits),
        ["document"],
        "left",
        spread_by=["document"],
    )
    text = col("record")[text_col]
    gaps = split(text, build_mention_pattern(col("names")))
    woven = zip_with(gaps, "edits.surrogate", lambda gap, new: concat_ws("", gap, new))
    real = F.filter("edits", lambda made: made["kind"].isNotNull())
    replacements = transform(real, lambda made: made.dropFields("position"))
    outputs = {
        text_col: when(col("edits").isNull(), text).otherwise(array_join(woven, "")),
        "replacements": coalesce(replacements, array()),
    }
    return unwrap_record(edited, outputs)
