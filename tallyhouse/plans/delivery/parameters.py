"""Default parameters for the delivery jobs."""

from dataclasses import dataclass
from datetime import date

# The year covered by the log's quarterly partitions.
LOG_YEAR = 2021


@dataclass(frozen=True)
class ReportParameters:
    """Report date, city and name filters, and thresholds for the daily reports."""

    today: date = date(2021, 12, 30)
    surnames: tuple[str, ...] = (
        "ВЕЛУМОРОВА",
        "ЗАРИТЕНИНА",
        "КУДЕЛОМОВА",
        "МИРОТАЛЁВА",
        "ТОЛИВАРСКАЯ",
        "ШЕНУКАРОВА",
    )
    birthday_city: int = 1
    birthday_days: int = 3
    dish_prefix: str = "salat"
    expensive_above: int = 1000
    partner_type: str = "Пекарня"
    partner_city: str = "Владивосток"
    payment_city: int = 2
    unpaid_city: int = 1
    ranking_start: str = "01.01.2021 00-00-00"
    ranking_end: str = "02.01.2021"


DEFAULTS = ReportParameters()
