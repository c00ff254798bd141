"""Column expressions for splitting TSV records and resolving fields by header."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_QUOTED_FIELD = f'"{_QUOTED_CONTENT}"'
_UNQUOTED_FIELD = r'(?!")[^\t]*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, converting empty fields to null.

    Returns null if the line is empty or has malformed quoting.
    """
    return F.transform(F.when(line != "", split_raw_fields(line)), unquote)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them. Return null if the quoting is malformed.

    A field that starts with a double quote must end with one, escapes inner quotes by doubling
    them, and may contain tabs and line breaks. Any other field is literal, including its quotes.
    """
    return F.when(~record.contains('"'), F.split(record, "\t")).when(
        record.rlike(rf"\A{_FIELD}(?:\t{_FIELD})*+\z"),
        F.regexp_extract_all(
            F.concat(record, F.lit("\t")), F.lit(rf"\G({_FIELD})\t"), 1
        ),
    )


def unquote(token: Column) -> Column:
    """Unquote and unescape a field from `split_raw_fields`. Return null if it is empty."""
    content = token.substr(F.lit(2), F.length(token) - 2)
    return (
        F.when(token.isin("", '""'), None)
        .when(token.startswith('"'), F.replace(content, F.lit('""'), F.lit('"')))
        .otherwise(token)
    )


def opens_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf'\A(?:{_FIELD}\t)*+"{_QUOTED_CONTENT}\z')


def closes_quote(line: Column) -> Column:
    """Check whether a line starting inside a quoted field completes its record."""
    return line.contains('"') & line.rlike(
        rf'\A{_QUOTED_CONTENT}"(?:\t{_FIELD})*+\r?\z'
    )


def stays_in_quote(line: Column) -> Column:
    """Check whether a line starting inside a quoted field is well formed and ends inside one."""
    reopen_pattern = rf'"(?:\t{_FIELD}(?=\t))*+\t"{_QUOTED_CONTENT}'
    return ~line.contains('"') | line.rlike(
        rf"\A{_QUOTED_CONTENT}(?:{reopen_pattern})?\z"
    )


def named(column: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks from a file header."""
    return F.expr("`" + column.replace("`", "``") + "`")


@dataclass(frozen=True)
class HeaderSuffix:
    """Selector for the first column whose name ends with `text`."""

    text: str


# Selects a field by column name, name suffix or 1-based position.
FieldSelector = str | HeaderSuffix | int


class Layout(Protocol):
    """Interface for resolving the fields of a record."""

    def value(
        self, *selectors: FieldSelector, otherwise: Column | None = None
    ) -> Column:
        """Return the field for the first matching selector, falling back to `otherwise` or null."""

    def if_named(self, names: Sequence[str], then: Column, otherwise: Column) -> Column:
        """Return `then` if the header contains all of `names`, else `otherwise`."""


class TableLayout:
    """Layout for a table with one column per field, resolved when the query plan is built."""

    def __init__(self, records: DataFrame):
        self._types = {
            name: dtype for name, dtype in records.dtypes if name != "line_no"
        }

    def find(self, *selectors: FieldSelector) -> str | None:
        """Return the column name for the first matching selector, or None."""
        names = list(self._types)
        for selector in selectors:
            if isinstance(selector, HeaderSuffix):
                matches = [name for name in names if name.endswith(selector.text)]
            elif isinstance(selector, int):
                matches = names[selector - 1 :]
            else:
                matches = [selector] if selector in names else []
            if matches:
                return matches[0]
        return None

    def value(
        self, *selectors: FieldSelector, otherwise: Column | None = None
    ) -> Column:
        name = self.find(*selectors)
        if name is None:
            return F.lit(None).cast("string") if otherwise is None else otherwise
        return (
            named(name) if self._types[name] == "string" else named(name).cast("string")
        )

    def if_named(self, names: Sequence[str], then: Column, otherwise: Column) -> Column:
        return then if all(name in self._types for name in names) else otherwise


class LineLayout:
    """Layout for rows with a `header` array and a `fields` array.

    Fields are resolved per row, so one query plan handles any number of files with mixed headers.
    """

    def find(self, *selectors: FieldSelector) -> Column:
        """Return the 1-based header position for the first matching selector, or null."""
        return F.coalesce(*map(self._place, selectors)).cast("int")

    def value(
        self, *selectors: FieldSelector, otherwise: Column | None = None
    ) -> Column:
        position = self.find(*selectors)
        field = F.get("fields", position - 1)
        return (
            field
            if otherwise is None
            else F.when(position.isNull(), otherwise).otherwise(field)
        )

    def if_named(self, names: Sequence[str], then: Column, otherwise: Column) -> Column:
        missing_names = F.array_except(F.lit(list(names)), "header")
        return F.when(F.size(missing_names) == 0, then).otherwise(otherwise)

    @staticmethod
    def _place(selector: FieldSelector) -> Column:
        if isinstance(selector, HeaderSuffix):
            suffix_matches = F.transform(
                "header", lambda name: name.endswith(selector.text)
            )
            return F.nullifzero(F.array_position(suffix_matches, True))
        if isinstance(selector, int):
            return F.when(F.size("header") >= selector, selector)
        return F.nullifzero(F.array_position("header", selector))
