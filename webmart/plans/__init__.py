"""Multi-step jobs that load, build and update a warehouse. They can be run from any scheduler."""
