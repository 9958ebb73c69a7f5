"""Column roles and raw record layouts for case tables."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import NumericType, StructType


@dataclass(frozen=True)
class ColumnRoles:
    """The label and feature columns of a table. Each column may have only one role."""

    label: str
    quantitative: Sequence[str] = ()
    categorical: Sequence[str] = ()

    def __post_init__(self):
        duplicates = [
            name
            for name, count in Counter([self.label, *self.features]).items()
            if count > 1
        ]
        if duplicates:
            raise ValueError(
                f"Columns with more than one role: {', '.join(duplicates)}"
            )
        if not self.features:
            raise ValueError("Name at least one quantitative or categorical feature")

    @property
    def features(self) -> list[str]:
        return [*self.quantitative, *self.categorical]

    def require_in(self, schema: StructType) -> None:
        """Raise ``ValueError`` if a column is missing from the schema or a quantitative column is not numeric."""
        missing = [
            name for name in (self.label, *self.features) if name not in schema.names
        ]
        if missing:
            raise ValueError(f"The table lacks the columns: {', '.join(missing)}")
        non_numeric = [
            name
            for name in self.quantitative
            if not isinstance(schema[name].dataType, NumericType)
        ]
        if non_numeric:
            raise ValueError(
                f"Quantitative columns must hold numbers: {', '.join(non_numeric)}"
            )


@dataclass(frozen=True)
class CaseLayout:
    """The text fields of a raw case record, in file order. The label is derived from the ``outcome`` field."""

    cells: Sequence[str]
    outcome: str
    roles: ColumnRoles
    descriptions: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.outcome not in self.cells:
            raise ValueError(f"The outcome {self.outcome} is not one of the cells")
        mismatched = sorted(set(self.features) ^ set(self.roles.features))
        if mismatched:
            raise ValueError(
                f"The roles must cover exactly the feature cells; they differ in: {', '.join(mismatched)}"
            )

    @property
    def features(self) -> list[str]:
        return [cell for cell in self.cells if cell != self.outcome]


# The fields of a heart exam record in file order, with their roles and descriptions.
EXAM_LAYOUT = CaseLayout(
    cells=(
        "age",
        "sex",
        "cp",
        "trestbps",
        "chol",
        "fbs",
        "restecg",
        "thalach",
        "exang",
        "oldpeak",
        "slope",
        "ca",
        "thal",
        "num",
    ),
    outcome="num",
    roles=ColumnRoles(
        label="disease",
        quantitative=("age", "trestbps", "chol", "thalach", "oldpeak", "ca"),
        categorical=("sex", "cp", "fbs", "restecg", "exang", "slope", "thal"),
    ),
    descriptions={
        "age": "Age, years",
        "sex": "Sex",
        "cp": "Kind of chest pain",
        "trestbps": "Blood pressure at rest",
        "chol": "Cholesterol",
        "fbs": "High fasting glucose",
        "restecg": "Heart trace at rest",
        "thalach": "Top pulse",
        "exang": "Pain on effort",
        "oldpeak": "Drop of the trace under effort",
        "slope": "Slope of the trace under effort",
        "ca": "Vessels marked",
        "thal": "Scan finding",
    },
)

# The number of lab markers in a panel.
PANEL_NUM_FEATURES = 30
