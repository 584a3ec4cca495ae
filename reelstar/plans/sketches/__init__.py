"""Approximate queries using data sketches, each with a documented error bound."""
