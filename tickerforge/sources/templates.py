"""Statement templates: fixed reference data that decides line order and codes.

The template table holds the lines of the known statement layouts and does not
grow with the data, so it is read whole and turned into literal maps and arrays.
Conforming millions of ticker-years to a template is then a narrow ``explode``
and a map lookup inside each task, with no join and no shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(text: str) -> str:
    """Vendor column spelling of a label: diacritics removed (đ to d), lower
    case, each run of characters other than a-z and 0-9 as one underscore, no
    underscore at either end."""
    text = text.replace("đ", "d").replace("Đ", "D")
    text = unicodedata.normalize("NFD", text)
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    return re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")


@dataclass(frozen=True)
class Line:
    statement: str
    position: int
    label: str
    item: str | None
    aliases: tuple


class Templates:
    """All statement layouts, keyed by statement name."""

    def __init__(self, lines: list[Line]):
        self.lines = lines
        self.by_statement: dict[str, list[Line]] = {}
        for line in sorted(lines, key=lambda x: (x.statement, x.position)):
            self.by_statement.setdefault(line.statement, []).append(line)

    @classmethod
    def from_df(cls, df: DataFrame) -> "Templates":
        rows = (df.select("statement", "position", "label", "item", "aliases")
                .dropDuplicates(["statement", "position"]).collect())
        return cls([Line(r.statement, r.position, r.label, r.item, tuple(r.aliases or ()))
                    for r in rows])

    def statement(self, name: str) -> list[Line]:
        return self.by_statement.get(name, [])

    def items(self, name: str) -> list[str]:
        return [ln.item for ln in self.statement(name) if ln.item]

    def line_at(self, name: str, position: int) -> Line:
        for ln in self.statement(name):
            if ln.position == position:
                return ln
        raise KeyError((name, position))

    def label_to_position(self, name: str, with_aliases: bool = True) -> dict[str, int]:
        """Trimmed label (and trimmed aliases) to the line's position. Lines
        are matched by position, so a line without an item code still fills."""
        out: dict[str, int] = {}
        for ln in self.statement(name):
            out.setdefault(ln.label.strip(), ln.position)
            if with_aliases:
                for a in ln.aliases:
                    out.setdefault(a.strip(), ln.position)
        return out

    def folded_to_position(self, name: str) -> dict[str, int]:
        """fold(label or alias) to line position: how wide vendor columns are named."""
        out: dict[str, int] = {}
        for ln in self.statement(name):
            for text in (ln.label, *ln.aliases):
                out.setdefault(fold(text), ln.position)
        return out

    def folded_to_item(self, name: str) -> dict[str, str]:
        """fold(label or alias) to item code."""
        items = {ln.position: ln.item for ln in self.statement(name)}
        return {k: items[p] for k, p in self.folded_to_position(name).items() if items[p]}

    # Column builders -----------------------------------------------------

    def lookup(self, name: str, key: Column, with_aliases: bool = True) -> Column:
        """Line position for a trimmed label, NULL when the label is not a line."""
        mapping = self.label_to_position(name, with_aliases)
        if not mapping:
            return F.lit(None).cast("int")
        return F.try_element_at(literal_map(sorted(mapping.items())), key)

    def item_of(self, name: str, position: Column) -> Column:
        """Item code of the line at ``position``."""
        return F.try_element_at(literal_map([(ln.position, ln.item) for ln in self.statement(name)]), position)

    def lines_array(self, name: str, items=None) -> Column:
        """Literal array of ``struct(position, label, item)`` in template order,
        limited to lines whose item is in ``items`` when given."""
        lines = [ln for ln in self.statement(name) if items is None or ln.item in items]
        body = ", ".join(
            f"named_struct('position', {ln.position}, 'label', {sql_literal(ln.label)}, "
            f"'item', {sql_literal(ln.item)})"
            for ln in lines)
        return F.expr(f"array({body})")


def sql_literal(v) -> str:
    """A Python value as Spark SQL literal text."""
    if v is None:
        return "CAST(NULL AS STRING)"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_map(pairs) -> Column:
    """A literal map built from one SQL expression, so a template becomes one
    constant in the plan."""
    pairs = list(pairs)
    keys = ", ".join(sql_literal(k) for k, _ in pairs)
    vals = ", ".join(sql_literal(v) for _, v in pairs)
    return F.expr(f"map_from_arrays(array({keys}), array({vals}))")


def load_templates(df: DataFrame) -> Templates:
    return Templates.from_df(df)
