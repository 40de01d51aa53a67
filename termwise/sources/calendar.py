"""The academic calendar. It grows by only three rows a year, so it is inlined in expressions rather than joined."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from termwise.errors import MissingInputError, QualityGateError
from termwise.functions.expressions import map_lookup, is_in
from termwise.session import collect_at_most

MAX_TERMS = 1_000

# Season codes used in term ids, in chronological order within a year.
SEASONS = {"SP": "Spring", "SU": "Summer", "FA": "Fall"}


class Term(NamedTuple):
    """An academic term. Its id is a four-digit year followed by a season code."""

    term_id: str
    term_order: int
    term_name: str


@dataclass(frozen=True)
class Calendar:
    """All terms, in calendar order."""

    terms: tuple[Term, ...]

    @classmethod
    def of(cls, terms_df: DataFrame) -> "Calendar":
        """Load the ``terms`` table, which must be non-empty, with no nulls and unique ids and orders."""
        terms = [
            Term(*row)
            for row in collect_at_most(
                terms_df.select(*Term._fields), MAX_TERMS, "calendar terms"
            )
        ]
        if not terms:
            raise MissingInputError("The calendar has no terms.")
        ids, orders, names = zip(*terms)
        if (
            None in ids + orders + names
            or len(set(ids)) < len(terms)
            or len(set(orders)) < len(terms)
        ):
            raise QualityGateError(
                "The calendar has an empty value, or a term_id or term_order that is repeated."
            )
        return cls(tuple(sorted(terms, key=lambda term: term.term_order)))

    @property
    def last(self) -> Term:
        """The latest term."""
        return self.terms[-1]

    def contains(self, term_id_column: str) -> str:
        """Return a SQL predicate that checks whether the column holds a known term id."""
        return is_in(term_id_column, [term.term_id for term in self.terms])

    def order_of(self, term_id_column: str) -> str:
        """Return a SQL expression that maps a term id to its ``term_order``, or null if the id is unknown."""
        return map_lookup(
            term_id_column, {term.term_id: term.term_order for term in self.terms}
        )

    def with_order(self, df: DataFrame) -> DataFrame:
        """Add a ``term_order`` column, looked up by ``term_id``."""
        return df.selectExpr("*", f"{self.order_of('term_id')} AS term_order")

    def upcoming(self, count: int) -> list[Term]:
        """Generate the next ``count`` terms after the latest term."""
        season_codes = list(SEASONS)
        last_index = int(self.last.term_id[:4]) * len(
            season_codes
        ) + season_codes.index(self.last.term_id[4:])
        terms = []
        for offset in range(1, count + 1):
            year, season_index = divmod(last_index + offset, len(season_codes))
            code = season_codes[season_index]
            terms.append(
                Term(
                    f"{year:04d}{code}",
                    self.last.term_order + offset,
                    f"{SEASONS[code]} term {year}",
                )
            )
        return terms
