"""Table specs: one object names the key, the label, the features and the declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class TableSpec:
    """Declared layout of a labeled source table.

    ``columns`` holds (name, type) pairs in source order, types as Spark DDL names
    (``bigint``, ``int``, ``string``).  ``features`` is the model's feature list in vector slot
    order.  The unlabeled (scoring) layout is the same without the label.
    """

    columns: tuple[tuple[str, str], ...]
    key: str
    label: str
    features: tuple[str, ...]
    slots: tuple[int | None, ...] | None = None

    def __post_init__(self):
        if self.slots is None:
            object.__setattr__(self, "slots", tuple(range(len(self.features))))
        if len(self.slots) != len(self.features):
            raise ValueError("one slot per feature is required")
        names = [n for n, _ in self.columns]
        for name in (self.key, self.label, *self.features):
            if name not in names:
                raise ValueError(f"column {name!r} is not in the declared schema")

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def unlabeled_names(self) -> list[str]:
        return [n for n, _ in self.columns if n != self.label]

    def feature_slots(self) -> list[tuple[str, int | None]]:
        """(feature, declared slot) in vector order; a slot may be undeclared (None)."""
        return list(zip(self.features, self.slots))

    def types(self) -> dict[str, str]:
        return dict(self.columns)

    def schema(self, labeled: bool = True) -> StructType:
        """The declared schema; every field is nullable, key and label included."""
        return StructType([
            StructField(n, _parse_datatype_string(t), True)
            for n, t in self.columns if labeled or n != self.label
        ])

    def string_columns(self) -> list[str]:
        return [n for n, t in self.columns if t == "string"]

    def integer_columns(self, labeled: bool = True) -> list[str]:
        return [n for n, t in self.columns if t in ("int", "bigint") and (labeled or n != self.label)]


def spec_from_catalog(catalog: DataFrame) -> TableSpec:
    """Build a spec from a column catalog table.

    The catalog has one row per source column: ``column_name``, ``position``, ``data_type``,
    ``role`` (key, feature, label or attribute) and ``feature_slot``.  It describes the schema,
    not the data, so it is small and bounded; it is read to the driver once.
    """
    rows = (catalog.select("column_name", "position", "data_type", "role", "feature_slot")
            .orderBy("position").collect())
    columns = tuple((r["column_name"], r["data_type"]) for r in rows)
    keys = [r["column_name"] for r in rows if r["role"] == "key"]
    labels = [r["column_name"] for r in rows if r["role"] == "label"]
    feats = sorted(((r["feature_slot"], r["position"], r["column_name"]) for r in rows if r["role"] == "feature"),
                   key=lambda t: (t[0] is None, t[0] if t[0] is not None else 0, t[1]))
    if len(keys) != 1 or len(labels) != 1:
        raise ValueError("the catalog must name exactly one key and one label")
    # Vector order is slot order; a feature without a declared slot goes after the others
    # (in source order), so the layout stays usable and the gap is visible in reports.
    return TableSpec(columns=columns, key=keys[0], label=labels[0],
                     features=tuple(n for _, _, n in feats), slots=tuple(s for s, _, _ in feats))


def catalog_frame(spark, spec: TableSpec) -> DataFrame:
    """The catalog table of a spec, the inverse of :func:`spec_from_catalog`."""
    slot = dict(spec.feature_slots())
    rows = []
    for pos, (name, dtype) in enumerate(spec.columns, start=1):
        role = ("key" if name == spec.key else "label" if name == spec.label
                else "feature" if name in slot else "attribute")
        rows.append((name, pos, dtype, role, slot.get(name), name != spec.label))
    return spark.createDataFrame(
        rows, "column_name string, position int, data_type string, role string, "
              "feature_slot int, in_unlabeled boolean")
