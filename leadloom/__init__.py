"""Campaign attribution on Spark: builds dashboard tables from manually maintained CRM sheets and message logs."""

__version__ = "0.1.0"
