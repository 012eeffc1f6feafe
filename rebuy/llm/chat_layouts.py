"""Normalize chat, instruction and prompt records with mixed layouts into canonical turns.

A record's nested field paths, such as ``messages[].role``, are hashed into a schema fingerprint. The fingerprint
selects a layout, which maps fields to turns. To support another dataset format, add a layout.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.expressions import let, null_to_empty


def _get_field(node: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(node, f"$.{path}" if path else "$", data_type)


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class FixedRoleTurn:
    """A fixed-role turn read from the ``text`` field, with ``addition`` appended after a blank line if present.

    An ``optional`` turn is omitted when its field is missing, null or empty.
    """

    role: str
    text: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        return {self.text: not self.optional} | (
            {self.addition: False} if self.addition else {}
        )

    def turns(self, record: Column) -> Column:
        """Extract an array of turns from a record."""
        text = F.concat_ws(
            "\n\n",
            F.array_remove(
                F.array(*(_get_field(record, path) for path in self.paths())), ""
            ),
        )
        turn_array = F.array(_make_turn(F.lit(self.role), text))
        return (
            F.filter(turn_array, lambda turn: turn.text != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class MessageTurns:
    """One turn per element of the ``within`` array, or for the record itself, with the role read from a field."""

    role: str
    text: str
    within: str | None = None
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        return {
            f"{self.within}[].{name}" if self.within else name: True
            for name in (self.role, self.text)
        }

    def turns(self, record: Column) -> Column:
        """Extract an array of turns from a record."""

        def to_turn(message: Column) -> Column:
            role = _get_field(message, self.role)
            role_cases = [
                F.when(role == old, new) for old, new in self.renamed_roles.items()
            ]
            return _make_turn(
                F.coalesce(*role_cases, role, F.lit("")),
                null_to_empty(_get_field(message, self.text)),
            )

        return F.transform(
            (
                _get_field(record, self.within, "array<variant>")
                if self.within
                else F.array(record)
            ),
            to_turn,
        )


Layouts = Mapping[str, Sequence[FixedRoleTurn | MessageTurns]]

_SYSTEM_TURN = FixedRoleTurn("system", "system", optional=True)
# Field mappings for common chat and instruction dataset formats.
LAYOUTS: Layouts = {
    "messages": (_SYSTEM_TURN, MessageTurns("role", "content", within="messages")),
    "speakers": (
        _SYSTEM_TURN,
        MessageTurns(
            "from", "value", "conversations", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "single_turn": (MessageTurns("role", "text"),),
    "instruction_output": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", "instruction", addition="input"),
        FixedRoleTurn("assistant", "output"),
    ),
    "instruction_response": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", "instruction", addition="context"),
        FixedRoleTurn("assistant", "response"),
    ),
    "prompt_completion": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "completion"),
    ),
    "prompt_response": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "response"),
    ),
    "question_answer": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", "question", addition="context"),
        FixedRoleTurn("assistant", "answer"),
    ),
}


def to_json_record(*columns: str) -> Column:
    """Serialize flat or nested columns as a JSON record, preserving null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def normalize_turns(
    records: DataFrame, record: Column | str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add each JSON record's schema ``fingerprint``, its ``layout`` and its ``turns``, an array of (role, text).

    Fields that no layout reads, such as ids and ratings, are excluded from the fingerprint. If two layouts share
    a fingerprint, the first takes precedence. Records that are null, invalid JSON or match no layout are kept
    with a null layout and null turns. Null roles and texts become empty strings. Rows are converted independently,
    without deduplication. Other columns pass through unless their names collide with an output column.
    """
    layout_paths = {
        name: {k: v for source in layout for k, v in source.paths().items()}
        for name, layout in layouts.items()
    }
    known_paths = sorted({path for paths in layout_paths.values() for path in paths})
    max_depth = max(path.count(".") + path.count("[]") for path in known_paths) + 1
    parsed = F.col("turns")
    layout_cases = [
        F.when(
            F.col("fingerprint").isin(
                *(
                    _schema_fingerprint(F.lit(path_set))
                    for path_set in _enumerate_path_sets(paths)
                )
            ),
            name,
        )
        for name, paths in layout_paths.items()
    ]
    turn_cases = [
        F.when(
            F.col("layout") == name,
            F.concat(*(source.turns(parsed) for source in layout)),
        )
        for name, layout in layouts.items()
    ]
    return (
        records.withColumn("turns", F.try_parse_json(record))
        .withColumn(
            "fingerprint",
            _schema_fingerprint(
                F.array_intersect(field_paths(parsed, max_depth), F.lit(known_paths))
            ),
        )
        .withColumn("layout", F.coalesce(*layout_cases))
        .withColumn("turns", F.coalesce(*turn_cases))
    )


def field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's distinct paths, up to ``max_depth`` levels of fields (``.name``) and arrays (``[]``)."""

    def collect_paths(node: Column, path: Column, remaining_depth: int) -> Column:
        if not remaining_depth:
            return F.array(path)
        entries = F.map_entries(_get_field(node, "", "map<string, variant>"))
        object_paths = F.transform(
            entries,
            lambda entry: collect_paths(
                entry.value, F.concat_ws(".", path, entry.key), remaining_depth - 1
            ),
        )
        array_paths = let(
            F.concat(null_to_empty(path), F.lit("[]")),
            lambda item_path: F.transform(
                _get_field(node, "", "array<variant>"),
                lambda item: collect_paths(item, item_path, remaining_depth - 1),
            ),
        )
        return F.array_union(
            F.array(path),
            F.coalesce(F.flatten(F.coalesce(object_paths, array_paths)), F.array()),
        )

    return F.array_compact(collect_paths(record, F.lit(None).cast("string"), max_depth))


def _schema_fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.sort_array(paths))


def _enumerate_path_sets(paths: Mapping[str, bool]) -> Iterator[list[str]]:
    """Yield the required paths combined with each subset of the optional paths."""
    optional = [path for path, required in paths.items() if not required]
    for size in range(len(optional) + 1):
        for omitted in combinations(optional, size):
            yield [path for path in paths if path not in omitted]
