"""Column expressions shared by the jobs (all built from pyspark.sql.functions)."""

from grossnet.functions.codes import parse_int_code, trim_space
from grossnet.functions.fiscal import (fiscal_date, fiscal_year, month_close,
                                       whole_days_between)
from grossnet.functions.numeric import (millions, percent_of, round_half_even,
                                        zero_if_invalid)

__all__ = ["parse_int_code", "trim_space", "fiscal_date", "fiscal_year",
           "month_close", "whole_days_between", "millions", "percent_of",
           "round_half_even", "zero_if_invalid"]
