"""Scripts of insert, update and delete commands on a document collection, run in order.

Each document has a ``position``: its place in the order of insertion, which no
later command changes.  It decides which match is the first, also where ids
repeat or are missing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .crud import delete_many, find, insert_documents, update_many
from .writes import assign_ids

POSITION = "position"
# Commands between two checkpoints, which keep the plan of a long script short.
STEPS = 20


@dataclass(frozen=True)
class Insert:
    """Add the ``fields`` of ``documents``, in the order of its columns ``order_by``."""

    documents: DataFrame
    order_by: Sequence[str]
    fields: Sequence[str]


@dataclass(frozen=True)
class Update:
    """Set ``values`` in every document that matches ``where``, or in the first one only."""

    where: Mapping[str, object]
    values: Mapping[str, object]
    first: bool = False


@dataclass(frozen=True)
class Delete:
    """Remove every document that matches ``where``, or the first one only."""

    where: Mapping[str, object]
    first: bool = False


def _target(docs: DataFrame, command: Update | Delete) -> Mapping[str, object] | Column:
    """What the command applies to: its filter, or the position of the first match."""
    if not command.first:
        return command.where
    return F.col(POSITION) == F.lit(find(docs, command.where).agg(F.min(POSITION)).first()[0]).cast("bigint")


def run_script(commands: Iterable[Insert | Update | Delete], docs: DataFrame | None = None) -> DataFrame:
    """The collection that ``commands`` leave of ``docs``, each seeing the effects of those before it.

    ``docs`` is a collection with positions, or None for an empty one.  Filters
    compare exactly; null or missing fields match nothing, and a command without
    a match changes nothing.  New documents follow the last position still in
    use or given by this script.
    """
    last = 0 if docs is None else docs.agg(F.max(POSITION)).first()[0] or 0
    for n, command in enumerate(commands, 1):
        if isinstance(command, Insert):
            new = (assign_ids(command.documents, command.order_by, last + 1, POSITION)
                   .select(POSITION, *command.fields).checkpoint(eager=True))
            last = new.agg(F.max(POSITION)).first()[0] or last
            docs = new if docs is None else insert_documents(docs, new)
        elif docs is None:
            continue
        elif isinstance(command, Update):
            docs = update_many(docs, _target(docs, command), command.values)
        else:
            docs = delete_many(docs, _target(docs, command))
        if n % STEPS == 0 and docs is not None:
            docs = docs.checkpoint(eager=True)
    if docs is None:
        raise ValueError("a script on no collection needs an insert")
    return docs
