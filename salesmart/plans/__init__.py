"""End-to-end jobs: land, stage, build, validate and publish one run date."""
