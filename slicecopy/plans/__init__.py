"""Multi-step jobs: copy, migrate, resume, refresh and their checks."""
