"""Runnable jobs of ``(spark, data_dir)`` that read the raw tables of a data folder."""
