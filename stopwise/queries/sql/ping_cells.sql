-- Each ping's mesh and cell, null off the grid.
SELECT record_id, mesh, cell
FROM clean_pings LEFT JOIN position_cells USING (lon, lat)
