"""Multi-step jobs: publication, refresh and end-to-end traces built from the operators."""
