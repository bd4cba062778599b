"""Where results go: changelogs, point and document stores, HTTP delivery, Kafka, pointer-switched tables."""
