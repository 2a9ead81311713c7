SELECT DISTINCT nodelabel, nodename FROM node_deliveries WHERE nodelabel IS NOT NULL AND nodename IS NOT NULL
