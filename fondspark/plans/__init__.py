"""End-to-end jobs composed from the operators: export, update, create, replay, restore."""
