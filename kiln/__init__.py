"""kiln: meter analytics, page classification and entity tagging as Spark jobs."""
