"""Synthetic texts and corpora for testing the text operators."""

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\n",
    "a",
    "  two  spaces  ",
    "tab\tand\x0bvertical\x0cfeed\r\n",
    "no\xa0break\u2003space \xa0 x\x1c\x85 y",
    "ÉCOLE İstanbul ΣΟΦΟΣ \u212a ﬁn ß",
    "霧丘区の天気 🙂🙂 \U0010ffff",
    "nul\x00byte",
    "lower ▁ block▁",
    "<s> </s> <|endoftext|>x <unk> <0x41>",
    "it's 12,5% off!! (really?) they'll",
]


def generate_random_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of random pseudo-words that is unlikely to repeat across calls."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random character insertions, deletions and substitutions to ``text``."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["x", "", "y" + text[pos]]) + text[pos + 1 :]
    return text


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    long_type = pa.int64()
    string_type = pa.string()
    int_type = pa.int32()
    schemas = {
        "documents": {
            "doc_id": long_type,
            "text": string_type,
            "lang": string_type,
            "n_chars": long_type,
        },
        "labels": {"doc_id": long_type, "quality": int_type, "toxic": int_type},
        "benchmark": {"item_id": long_type, "text": string_type},
        "pages": {"page_id": long_type, "url": string_type},
    }
    for name, schema in schemas.items():
        records = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
