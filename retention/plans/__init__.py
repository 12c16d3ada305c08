"""End-to-end jobs. Each public job takes (spark, data_dir) and returns a
DataFrame; jobs that persist results also write lake tables under the
session's shared work folder (see ``retention.sources.lake``)."""
