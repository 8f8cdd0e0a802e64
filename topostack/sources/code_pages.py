"""Resolve the text encodings declared by shapefiles."""

from __future__ import annotations

import codecs
import re

import pyarrow as pa

from topostack.frames import arrow_udf

# Code pages by dBASE language driver ID, used only as a fallback when there is no .cpg.
_CODE_PAGE_BY_LANGUAGE_ID = {
    0x01: "437",
    0x02: "850",
    0x03: "1252",
    0x57: "1252",
    0x64: "852",
    0x65: "866",
    0xC8: "1250",
    0xC9: "1251",
    0xCA: "1254",
    0xCB: "1253",
}
_PRINTABLE_ASCII = bytes(range(0x20, 0x7F))


def codec_name(code_page: str) -> str | None:
    """Map a .cpg code page to a Python codec, or ``None`` if unknown or not ASCII-compatible."""
    name = re.sub(r"^(ANSI|OEM)\s*", "", code_page.strip().upper())
    if iso_match := re.fullmatch(r"(?:ISO)?[-_ ]?8859[-_ ]?(\d+)", name):
        name = f"iso8859-{iso_match[1]}"
    try:
        codec = codecs.lookup(f"cp{name}" if name.isdigit() else name).name
        return (
            codec
            if _PRINTABLE_ASCII.decode(codec) == _PRINTABLE_ASCII.decode()
            else None
        )
    except (LookupError, ValueError):
        return None


@arrow_udf("STRUCT<encoding STRING, field_names ARRAY<STRING>>")
def declared_text(cpg: pa.Array, dbf_head: pa.Array) -> pa.Array:
    """Return each shapefile's declared encoding (UTF-8 by default) and decoded field names."""
    results = []
    for cpg_content, head in zip(
        cpg.fill_null(b"").to_pylist(), dbf_head.fill_null(b"").to_pylist()
    ):
        header_code_page = _CODE_PAGE_BY_LANGUAGE_ID.get(
            int.from_bytes(head[29:30]), "UTF-8"
        )
        encoding = codec_name(
            cpg_content.decode("utf-8-sig", "replace").strip() or header_code_page
        )
        raw_names = (
            head[offset : offset + 11].partition(b"\0")[0]
            for offset in range(32, len(head) - 31, 32)
        )
        results.append(
            (
                encoding,
                [name.decode(encoding or "ascii", "replace") for name in raw_names],
            )
        )
    return pa.array(
        results,
        pa.struct({"encoding": pa.string(), "field_names": pa.list_(pa.string())}),
    )
