SELECT * FROM stored_quakes
