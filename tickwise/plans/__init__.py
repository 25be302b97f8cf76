"""Jobs: functions of (spark, table root) that read stored tables and compose operators."""
