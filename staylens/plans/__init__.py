"""Ready-to-run jobs of ``(spark, data_dir)``, one per report, and the command line."""
