"""Domain jobs. Each module holds DataFrame-to-DataFrame steps and jobs that
take ``(spark, base)``, where ``base`` is the folder holding the input tables."""
