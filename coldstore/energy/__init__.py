"""Power, energy and the electrical and thermodynamic condition of the plants."""
