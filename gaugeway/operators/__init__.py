"""DataFrame operators for the relay stages, and the order-aware primitives they build on."""
