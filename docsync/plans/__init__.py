"""Named jobs of ``(spark, root)`` and the document builders they use."""
