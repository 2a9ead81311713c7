"""Multi-step jobs: graph loads, upserts, drop replay and delivery to outside stores."""
