"""Jobs that orchestrate operators and persist their results: build, publish and incremental loads."""
