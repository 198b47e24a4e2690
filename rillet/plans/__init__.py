"""Ready-made jobs: each takes ``(spark, base_dir)``, reads the feeds it needs
from ``base_dir`` and returns the result DataFrame."""
