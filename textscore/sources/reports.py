"""Format the classification report and write it to a text file."""

from pyspark.sql import DataFrame, Row

from textscore.folders import Folder
from textscore.operators.bounded import collect_bounded
from textscore.operators.corpus import MAX_LABELS
from textscore.operators.frames import create_small_df
from textscore.operators.metrics import METRIC_NAMES, classification_report

REPORT_FILE = "classification_report.txt"


def format_report(rows: list[Row]) -> str:
    """Format ``classification_report`` rows as an aligned text table."""
    row_labels = [row.kind if row.label is None else row.label for row in rows]
    width = max(map(len, row_labels), default=0)
    lines = [
        " " * width
        + "".join(f"{heading:>11}" for heading in (*METRIC_NAMES, "support"))
    ]
    for row_label, row in zip(row_labels, rows):
        if row.kind == "accuracy":
            lines.append("")
        cells = [
            "" if row[metric] is None else f"{row[metric]:.4f}"
            for metric in METRIC_NAMES
        ]
        lines.append(
            row_label.rjust(width)
            + "".join(f"{cell:>11}" for cell in (*cells, row.support))
        )
    return "\n".join(lines) + "\n"


def write_classification_report(predictions: DataFrame, folder: Folder) -> DataFrame:
    """Write the classification report to ``folder`` and return it as a DataFrame without recomputing it."""
    report = classification_report(predictions)
    rows = collect_bounded(report, MAX_LABELS + 3, "report rows")
    folder.publish_text(REPORT_FILE, format_report(rows))
    return create_small_df(folder.spark, rows, report.schema)
