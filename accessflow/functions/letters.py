"""The cover letter that goes with each delivered export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Our own wording. Only the names change between recipients; a missing name is
# left empty rather than printed as "null".
LETTER_TEMPLATE = (
    "Dear {first_name} {second_name},\n"
    "\n"
    "As you asked, attached is the export of the personal data our ride service "
    "holds about you.\n"
    "If you have any questions about it, please contact our data protection team "
    "by replying to this message.\n"
    "\n"
    "Kind regards,\n"
    "Data protection team\n"
)


def render_letter(first_name: Column, second_name: Column) -> Column:
    """Fill the template with the names, unchanged apart from null -> empty text."""
    head, rest = LETTER_TEMPLATE.split("{first_name}", 1)
    middle, tail = rest.split("{second_name}", 1)
    return F.concat(F.lit(head), F.coalesce(first_name, F.lit("")), F.lit(middle),
                    F.coalesce(second_name, F.lit("")), F.lit(tail))
